-- each payment with all its visit's drug or examination lines
WITH lines AS (
  SELECT m.registration_id, '药品费' AS fee_type, m.detail_id AS line_id, d.name AS item_name, m.quantity, d.price
  FROM medication_detail m LEFT JOIN drug d ON d.drug_id = m.drug_id
  UNION ALL
  SELECT c.registration_id, '检查费', c.check_id, i.name, c.quantity, i.price
  FROM check_detail c LEFT JOIN check_item i ON i.item_id = c.item_id
)
SELECT p.payment_id, p.registration_id, p.fee_type, p.pay_status, p.insurance_amount + p.self_pay_amount AS total_amount,
       l.line_id, l.item_name, l.quantity, l.price
FROM payment p LEFT JOIN lines l ON l.registration_id = p.registration_id AND l.fee_type = p.fee_type
