-- patient directory with display codes
SELECT patient_id, 'P25' || LPAD(CAST((patient_id - 1) % 12 + 1 AS VARCHAR), 2, '0') || '-' ||
       LPAD(CAST(patient_id AS VARCHAR), 4, '0') AS patient_code,
       name, gender, birth_date, contact, id_card, insurance_card, insurance_balance
FROM patient
