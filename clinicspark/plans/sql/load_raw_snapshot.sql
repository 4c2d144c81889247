-- rows read, written and quarantined per raw table; exact request-log copies collapse to one row
SELECT 'sys_user' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT (x.id IS NULL OR (SELECT COUNT(*) FROM sys_user y WHERE y.id = x.id) > 1 OR x.username IS NULL OR x.password_hash IS NULL OR (SELECT COUNT(*) FROM sys_user y WHERE y.username = x.username) > 1)) AS rows_written,
         COUNT(*) FILTER (WHERE x.id IS NULL OR (SELECT COUNT(*) FROM sys_user y WHERE y.id = x.id) > 1 OR x.username IS NULL OR x.password_hash IS NULL OR (SELECT COUNT(*) FROM sys_user y WHERE y.username = x.username) > 1) AS rows_quarantined FROM sys_user x
UNION ALL
SELECT 'doctor' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT (x.doctor_id IS NULL OR (SELECT COUNT(*) FROM doctor y WHERE y.doctor_id = x.doctor_id) > 1)) AS rows_written,
         COUNT(*) FILTER (WHERE x.doctor_id IS NULL OR (SELECT COUNT(*) FROM doctor y WHERE y.doctor_id = x.doctor_id) > 1) AS rows_quarantined FROM doctor x
UNION ALL
SELECT 'patient' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT (x.patient_id IS NULL OR (SELECT COUNT(*) FROM patient y WHERE y.patient_id = x.patient_id) > 1)) AS rows_written,
         COUNT(*) FILTER (WHERE x.patient_id IS NULL OR (SELECT COUNT(*) FROM patient y WHERE y.patient_id = x.patient_id) > 1) AS rows_quarantined FROM patient x
UNION ALL
SELECT 'schedule' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT (x.schedule_id IS NULL OR (SELECT COUNT(*) FROM schedule y WHERE y.schedule_id = x.schedule_id) > 1)) AS rows_written,
         COUNT(*) FILTER (WHERE x.schedule_id IS NULL OR (SELECT COUNT(*) FROM schedule y WHERE y.schedule_id = x.schedule_id) > 1) AS rows_quarantined FROM schedule x
UNION ALL
SELECT 'registration' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT (x.registration_id IS NULL OR (SELECT COUNT(*) FROM registration y WHERE y.registration_id = x.registration_id) > 1)) AS rows_written,
         COUNT(*) FILTER (WHERE x.registration_id IS NULL OR (SELECT COUNT(*) FROM registration y WHERE y.registration_id = x.registration_id) > 1) AS rows_quarantined FROM registration x
UNION ALL
SELECT 'medical_record' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT (x.registration_id IS NULL OR (SELECT COUNT(*) FROM medical_record y WHERE y.registration_id = x.registration_id) > 1 OR x.visit_time IS NULL)) AS rows_written,
         COUNT(*) FILTER (WHERE x.registration_id IS NULL OR (SELECT COUNT(*) FROM medical_record y WHERE y.registration_id = x.registration_id) > 1 OR x.visit_time IS NULL) AS rows_quarantined FROM medical_record x
UNION ALL
SELECT 'drug' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT (x.drug_id IS NULL OR (SELECT COUNT(*) FROM drug y WHERE y.drug_id = x.drug_id) > 1)) AS rows_written,
         COUNT(*) FILTER (WHERE x.drug_id IS NULL OR (SELECT COUNT(*) FROM drug y WHERE y.drug_id = x.drug_id) > 1) AS rows_quarantined FROM drug x
UNION ALL
SELECT 'check_item' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT (x.item_id IS NULL OR (SELECT COUNT(*) FROM check_item y WHERE y.item_id = x.item_id) > 1)) AS rows_written,
         COUNT(*) FILTER (WHERE x.item_id IS NULL OR (SELECT COUNT(*) FROM check_item y WHERE y.item_id = x.item_id) > 1) AS rows_quarantined FROM check_item x
UNION ALL
SELECT 'payment' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT (x.payment_id IS NULL OR (SELECT COUNT(*) FROM payment y WHERE y.payment_id = x.payment_id) > 1 OR x.fee_type IS NULL OR x.insurance_amount IS NULL OR x.self_pay_amount IS NULL OR x.pay_method IS NULL OR x.pay_time IS NULL OR x.pay_status IS NULL)) AS rows_written,
         COUNT(*) FILTER (WHERE x.payment_id IS NULL OR (SELECT COUNT(*) FROM payment y WHERE y.payment_id = x.payment_id) > 1 OR x.fee_type IS NULL OR x.insurance_amount IS NULL OR x.self_pay_amount IS NULL OR x.pay_method IS NULL OR x.pay_time IS NULL OR x.pay_status IS NULL) AS rows_quarantined FROM payment x
UNION ALL
SELECT 'medication_detail' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT (x.detail_id IS NULL OR (SELECT COUNT(*) FROM medication_detail y WHERE y.detail_id = x.detail_id) > 1 OR x.quantity IS NULL)) AS rows_written,
         COUNT(*) FILTER (WHERE x.detail_id IS NULL OR (SELECT COUNT(*) FROM medication_detail y WHERE y.detail_id = x.detail_id) > 1 OR x.quantity IS NULL) AS rows_quarantined FROM medication_detail x
UNION ALL
SELECT 'check_detail' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT (x.check_id IS NULL OR (SELECT COUNT(*) FROM check_detail y WHERE y.check_id = x.check_id) > 1 OR x.quantity IS NULL)) AS rows_written,
         COUNT(*) FILTER (WHERE x.check_id IS NULL OR (SELECT COUNT(*) FROM check_detail y WHERE y.check_id = x.check_id) > 1 OR x.quantity IS NULL) AS rows_quarantined FROM check_detail x
UNION ALL
SELECT 'request_log', SUM(copies), COUNT(*) FILTER (WHERE NOT bad), COALESCE(SUM(copies) FILTER (WHERE bad), 0)
FROM (
  SELECT g.copies, g.request_id IS NULL OR g.request_time IS NULL OR g.logged_at IS NULL OR g.action IS NULL
         OR v.versions > 1 AS bad
  FROM (SELECT *, COUNT(*) AS copies FROM request_log GROUP BY ALL) g
  LEFT JOIN (SELECT request_id, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM request_log) GROUP BY request_id) v
    ON v.request_id IS NOT DISTINCT FROM g.request_id
)
