-- what each visit owes per fee type at current prices against what was billed
WITH c AS (
  SELECT r.registration_id, '挂号费' AS fee_type, s.reg_fee AS cost FROM registration r
  JOIN schedule s ON s.schedule_id = r.schedule_id WHERE r.visit_status <> '已取消'
  UNION ALL
  SELECT m.registration_id, '药品费', d.price * m.quantity FROM medication_detail m JOIN drug d ON d.drug_id = m.drug_id
  UNION ALL
  SELECT k.registration_id, '检查费', i.price FROM check_detail k JOIN check_item i ON i.item_id = k.item_id
  WHERE k.result IS DISTINCT FROM '无'
), due AS (
  SELECT registration_id, fee_type, CASE WHEN BOOL_OR(cost IS NULL) THEN NULL ELSE SUM(cost) END AS due, TRUE AS charged
  FROM c WHERE registration_id IS NOT NULL GROUP BY ALL
), paid AS (
  SELECT registration_id, fee_type, SUM(insurance_amount + self_pay_amount) AS billed, COUNT(*) AS payments FROM payment
  WHERE registration_id IS NOT NULL AND fee_type IN ('挂号费', '药品费', '检查费') GROUP BY ALL
), b AS (
  SELECT registration_id, fee_type, CASE WHEN charged THEN due ELSE 0 END AS due, COALESCE(billed, 0) AS billed,
         COALESCE(payments, 0) AS payments
  FROM due FULL JOIN paid USING (registration_id, fee_type)
)
SELECT *, CASE WHEN due IS NULL THEN 'UNPRICED' WHEN ABS(due - billed) < 0.005 THEN 'MATCH' WHEN payments = 0 THEN 'UNBILLED'
               WHEN billed < due THEN 'UNDERBILLED' ELSE 'OVERBILLED' END AS finding
FROM b
