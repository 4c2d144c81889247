-- examination catalogue with category codes
SELECT item_id,
       CASE item_id % 4 WHEN 0 THEN 'C3401' WHEN 1 THEN 'C2203' WHEN 2 THEN 'C3105' ELSE 'C4705' END AS category_code,
       CASE item_id % 4 WHEN 0 THEN 'C3401' WHEN 1 THEN 'C2203' WHEN 2 THEN 'C3105' ELSE 'C4705' END
         || '-' || LPAD(CAST(item_id AS VARCHAR), 5, '0') AS display_code,
       name, price, department, CAST(ROUND(insurance_rate * 100) AS INTEGER) AS percent_covered
FROM check_item
