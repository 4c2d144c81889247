-- the registration named by each distinct request target
SELECT k.registration_id, r.registration_id IS NOT NULL AS found, r.patient_id, r.schedule_id, r.reg_time, r.visit_status
FROM (SELECT DISTINCT registration_id FROM request_log WHERE registration_id IS NOT NULL) k
LEFT JOIN registration r ON r.registration_id = k.registration_id
