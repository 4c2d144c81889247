-- id cards held by more than one patient
SELECT id_card, COUNT(*) AS patients, LIST(patient_id ORDER BY patient_id) AS patient_ids
FROM patient WHERE id_card IS NOT NULL GROUP BY id_card HAVING COUNT(*) > 1
