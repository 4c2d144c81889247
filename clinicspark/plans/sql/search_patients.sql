-- patients named 陈 whose id card contains 1990
SELECT patient_id, name, gender, birth_date, contact, id_card, insurance_card, insurance_balance FROM patient
WHERE name LIKE '%陈%' AND id_card LIKE '%1990%'
