-- invoice number, safe file name, line count and payment totals of every visit with patient, session and doctor
WITH v AS (
  SELECT r.registration_id, p.name, r.reg_time
  FROM registration r JOIN patient p ON p.patient_id = r.patient_id
  JOIN schedule s ON s.schedule_id = r.schedule_id JOIN doctor d ON d.doctor_id = s.doctor_id
), t AS (
  SELECT registration_id, SUM(insurance_amount) AS i, SUM(self_pay_amount) AS s FROM payment GROUP BY registration_id
), m AS (
  SELECT md.registration_id, COUNT(*) AS n FROM medication_detail md JOIN drug d ON d.drug_id = md.drug_id
  GROUP BY md.registration_id
), c AS (
  SELECT cd.registration_id, COUNT(*) AS n FROM check_detail cd JOIN check_item i ON i.item_id = cd.item_id
  GROUP BY cd.registration_id
)
SELECT v.registration_id,
       LPAD(CAST(ROW_NUMBER() OVER (ORDER BY v.registration_id) AS VARCHAR), 8, '0') AS invoice_number,
       regexp_replace(v.name || '_' || STRFTIME(v.reg_time, '%Y%m%d%H%M') || '.pdf', '[<>:"/\\|?*]', '_', 'g')
         AS file_name,
       CAST(1 + COALESCE(m.n, 0) + COALESCE(c.n, 0) AS INTEGER) AS line_count,
       COALESCE(t.i, 0) AS total_insurance, COALESCE(t.s, 0) AS total_self_pay,
       COALESCE(t.i, 0) + COALESCE(t.s, 0) AS total_fee
FROM v LEFT JOIN t ON t.registration_id = v.registration_id LEFT JOIN m ON m.registration_id = v.registration_id
LEFT JOIN c ON c.registration_id = v.registration_id
