-- daily invoice numbers in registration order
SELECT r.registration_id, DATE '2026-03-16' AS issue_date,
       LPAD(CAST(ROW_NUMBER() OVER (ORDER BY r.registration_id) AS VARCHAR), 8, '0') AS invoice_number
FROM registration r JOIN patient p ON p.patient_id = r.patient_id
JOIN schedule s ON s.schedule_id = r.schedule_id JOIN doctor d ON d.doctor_id = s.doctor_id
