-- pending charges per patient, latest first
SELECT r.patient_id, p.payment_id, p.registration_id, p.fee_type, p.insurance_amount + p.self_pay_amount AS amount,
       p.fee_type || ' (挂号ID: ' || CAST(p.registration_id AS VARCHAR) || ')' AS description, p.pay_time,
       CAST(ROW_NUMBER() OVER (PARTITION BY r.patient_id ORDER BY p.pay_time DESC, p.payment_id DESC) AS INTEGER)
         AS row_rank
FROM payment p JOIN registration r ON r.registration_id = p.registration_id
WHERE p.pay_status = '待支付' AND r.patient_id IS NOT NULL
