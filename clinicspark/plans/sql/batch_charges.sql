-- trigger-style billing: one unpaid WeChat charge per visit and fee type, one unit per line
WITH l AS (
  SELECT m.registration_id, '药品费' AS fee_type, d.price, d.insurance_rate AS rate
  FROM medication_detail m JOIN drug d ON d.drug_id = m.drug_id
  UNION ALL
  SELECT c.registration_id, '检查费', i.price, i.insurance_rate
  FROM check_detail c JOIN check_item i ON i.item_id = c.item_id
)
SELECT registration_id, fee_type, SUM(price * rate) AS insurance_amount, SUM(price * (1 - rate)) AS self_pay_amount,
       '微信支付' AS pay_method, '未支付' AS pay_status
FROM l GROUP BY registration_id, fee_type
