-- open insured amounts against balances
WITH o AS (
  SELECT r.patient_id, COUNT(*) AS open_charges, SUM(p.insurance_amount) AS open_insurance
  FROM payment p JOIN registration r ON r.registration_id = p.registration_id
  WHERE p.pay_status IN ('待支付', '未支付') AND r.patient_id IS NOT NULL GROUP BY r.patient_id
)
SELECT o.patient_id, o.open_charges, o.open_insurance, pt.insurance_balance AS balance,
       CASE WHEN pt.insurance_balance IS NULL THEN NULL ELSE GREATEST(0, o.open_insurance - pt.insurance_balance) END
         AS shortfall
FROM o JOIN patient pt ON pt.patient_id = o.patient_id
