-- doctors of each examination department, of any status
SELECT k.department, d.doctor_id, d.name AS doctor_name, d.doctor_id IS NOT NULL AS has_doctors
FROM (SELECT DISTINCT department FROM check_item WHERE department IS NOT NULL) k
LEFT JOIN doctor d ON d.department = k.department
