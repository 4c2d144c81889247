-- accounts whose patient link changes when each patient's id card is linked
WITH t AS (SELECT id_card, MAX(patient_id) AS new_patient_id FROM patient WHERE id_card IS NOT NULL GROUP BY id_card),
a AS (SELECT id_card, MIN(id) AS id FROM sys_user WHERE id_card IS NOT NULL GROUP BY id_card)
SELECT u.id AS user_id, u.patient_id AS old_patient_id, t.new_patient_id
FROM a JOIN t ON t.id_card = a.id_card JOIN sys_user u ON u.id = a.id
WHERE u.patient_id IS DISTINCT FROM t.new_patient_id
