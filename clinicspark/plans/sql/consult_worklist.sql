-- doctors' live visits on 2026-03-16 and all live visits for admins
WITH acc AS (
  SELECT u.id AS user_id,
         CASE WHEN u.role = 'admin' THEN 'admin' WHEN u.role = 'doctor' THEN 'doctor' ELSE 'patient' END AS cls,
         (SELECT MIN(d.doctor_id) FROM doctor d WHERE d.user_id = u.id) AS doctor_id
  FROM sys_user u
), v AS (
  SELECT r.registration_id, r.patient_id, p.name AS patient_name, s.date, s.time_slot, r.visit_status, s.doctor_id
  FROM registration r LEFT JOIN patient p ON p.patient_id = r.patient_id LEFT JOIN schedule s ON s.schedule_id = r.schedule_id
  WHERE r.visit_status IS NOT NULL AND r.visit_status <> '已取消'
)
SELECT a.user_id, v.registration_id, v.patient_id, v.patient_name, v.date, v.time_slot, v.visit_status
FROM acc a JOIN v ON a.cls = 'admin'
UNION ALL
SELECT a.user_id, v.registration_id, v.patient_id, v.patient_name, v.date, v.time_slot, v.visit_status
FROM acc a JOIN v ON a.cls = 'doctor' AND v.doctor_id = a.doctor_id AND v.date = DATE '2026-03-16'
