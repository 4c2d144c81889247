-- visit header with the totals of all the visit's payments
WITH t AS (
  SELECT registration_id, SUM(insurance_amount) AS i, SUM(self_pay_amount) AS s FROM payment GROUP BY registration_id
)
SELECT r.registration_id, r.patient_id, p.name AS patient_name, p.gender, p.birth_date, p.id_card, p.contact,
       r.reg_time, d.name AS doctor_name, d.department, r.visit_status,
       COALESCE(t.i, 0) AS total_insurance, COALESCE(t.s, 0) AS total_self_pay,
       COALESCE(t.i, 0) + COALESCE(t.s, 0) AS total_fee
FROM registration r
JOIN patient p ON p.patient_id = r.patient_id
JOIN schedule s ON s.schedule_id = r.schedule_id
JOIN doctor d ON d.doctor_id = s.doctor_id
LEFT JOIN t ON t.registration_id = r.registration_id
