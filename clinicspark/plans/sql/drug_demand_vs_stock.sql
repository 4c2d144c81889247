-- prescription lines and units per drug against stock
SELECT d.drug_id, d.name, d.stock, COUNT(m.detail_id) AS lines, COALESCE(SUM(m.quantity), 0) AS units
FROM drug d LEFT JOIN medication_detail m ON m.drug_id = d.drug_id
GROUP BY d.drug_id, d.name, d.stock
