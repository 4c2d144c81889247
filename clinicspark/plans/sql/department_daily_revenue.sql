-- charges per department, session date, fee type and status
SELECT d.department, s.date, p.fee_type, p.pay_status, COUNT(*) AS payments, SUM(p.insurance_amount) AS insurance_amount,
       SUM(p.self_pay_amount) AS self_pay_amount, SUM(p.insurance_amount) + SUM(p.self_pay_amount) AS total_amount
FROM payment p JOIN registration r ON r.registration_id = p.registration_id
JOIN schedule s ON s.schedule_id = r.schedule_id JOIN doctor d ON d.doctor_id = s.doctor_id
GROUP BY d.department, s.date, p.fee_type, p.pay_status
