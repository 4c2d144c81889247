-- prescription lines priced from the current catalogue
SELECT m.detail_id, m.registration_id, d.name AS drug_name, d.specification, d.price, m.quantity,
       d.price * m.quantity AS subtotal, d.insurance_rate
FROM medication_detail m JOIN drug d ON d.drug_id = m.drug_id
