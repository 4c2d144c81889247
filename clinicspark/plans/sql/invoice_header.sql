-- invoice header of every visit issued on 2026-03-16
SELECT r.registration_id, '144001900111' AS invoice_code, DATE '2026-03-16' AS issue_date, p.name AS patient_name,
       p.gender, CAST(FLOOR(DATEDIFF('day', p.birth_date, DATE '2026-03-16') / 365) AS INTEGER) AS age,
       p.insurance_card, p.id_card, d.department, d.name AS doctor_name, s.date AS visit_date, s.time_slot
FROM registration r JOIN patient p ON p.patient_id = r.patient_id
JOIN schedule s ON s.schedule_id = r.schedule_id JOIN doctor d ON d.doctor_id = s.doctor_id
