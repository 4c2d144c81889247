-- drug catalogue as staff see it
SELECT drug_id, '国药准字H2024' || LPAD(CAST(drug_id AS VARCHAR), 4, '0') AS display_code, name, specification, price,
       CAST(ROUND(insurance_rate * 100) AS INTEGER) AS percent_covered, stock,
       CASE WHEN remark IS NULL OR remark = '' THEN '无' ELSE remark END AS remark_label, status
FROM drug
