-- active internal-medicine doctors whose name contains 张
SELECT doctor_id, name, gender, title, department, phone, status, user_id FROM doctor
WHERE name LIKE '%张%' AND department = '内科' AND status = '在职'
