-- insured, self-paid and total amounts of every registration over all its payments
SELECT r.registration_id,
       COALESCE(SUM(p.insurance_amount), 0) AS total_insurance,
       COALESCE(SUM(p.self_pay_amount), 0) AS total_self_pay,
       COALESCE(SUM(p.insurance_amount), 0) + COALESCE(SUM(p.self_pay_amount), 0) AS total_fee
FROM registration r LEFT JOIN payment p ON p.registration_id = r.registration_id
GROUP BY r.registration_id
