-- drug charge per visit at current prices; a NULL price or rate makes the amounts NULL
WITH l AS (
  SELECT m.registration_id, d.price * m.quantity AS cost, d.insurance_rate AS rate
  FROM medication_detail m JOIN drug d ON d.drug_id = m.drug_id
), g AS (
  SELECT registration_id, SUM(cost) AS cost, SUM(cost * rate) AS ins, SUM(cost - cost * rate) AS own,
         BOOL_OR(cost IS NULL OR rate IS NULL) AS has_null
  FROM l GROUP BY registration_id
)
SELECT registration_id,
       CASE WHEN has_null THEN NULL ELSE cost END AS cost,
       CASE WHEN has_null THEN NULL ELSE ins END AS insurance_amount,
       CASE WHEN has_null THEN NULL ELSE own END AS self_pay_amount
FROM g WHERE has_null OR cost > 0
