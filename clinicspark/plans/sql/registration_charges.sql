-- each session's fee split at the fixed 80% insured rate
SELECT schedule_id, reg_fee, reg_fee * 0.8 AS insurance_amount, reg_fee * (1 - 0.8) AS self_pay_amount
FROM schedule
