-- paid charges per patient grouped by visit, newest visits first
WITH p AS (
  SELECT r.patient_id, p.registration_id, r.reg_time, d.name AS doctor_name, p.payment_id, p.fee_type,
         p.insurance_amount + p.self_pay_amount AS total_amount, p.pay_time
  FROM payment p JOIN registration r ON r.registration_id = p.registration_id
  LEFT JOIN schedule s ON s.schedule_id = r.schedule_id LEFT JOIN doctor d ON d.doctor_id = s.doctor_id
  WHERE p.pay_status = '已支付' AND r.patient_id IS NOT NULL
), v AS (
  SELECT patient_id, registration_id, reg_time, MAX(pay_time) AS last_pay FROM p
  GROUP BY patient_id, registration_id, reg_time
), vr AS (
  SELECT registration_id, CAST(ROW_NUMBER() OVER (PARTITION BY patient_id
         ORDER BY reg_time DESC NULLS LAST, last_pay DESC, registration_id DESC) AS INTEGER) AS visit_rank
  FROM v
)
SELECT p.*, vr.visit_rank,
       CAST(ROW_NUMBER() OVER (PARTITION BY p.registration_id ORDER BY p.pay_time DESC, p.payment_id DESC) AS INTEGER)
         AS item_rank
FROM p JOIN vr ON vr.registration_id = p.registration_id
