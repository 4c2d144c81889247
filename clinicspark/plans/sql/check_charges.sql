-- examination charge per visit at unit price, skipping results exactly '无'
WITH l AS (
  SELECT c.registration_id, i.price AS cost, i.insurance_rate AS rate
  FROM check_detail c JOIN check_item i ON i.item_id = c.item_id
  WHERE c.result IS NULL OR c.result <> '无'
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
