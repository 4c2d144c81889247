-- registrations each account may see, newest first, with fallback labels
WITH acc AS (
  SELECT u.id AS user_id, u.patient_id,
         CASE WHEN u.role = 'admin' THEN 'admin' WHEN u.role = 'doctor' THEN 'doctor' ELSE 'patient' END AS cls,
         (SELECT MIN(d.doctor_id) FROM doctor d WHERE d.user_id = u.id) AS doctor_id
  FROM sys_user u
), v AS (
  SELECT r.registration_id, r.patient_id, p.name AS patient_name, s.doctor_id, d.name AS doctor_name, d.department,
         s.date, s.time_slot, r.visit_status, r.reg_time
  FROM registration r LEFT JOIN patient p ON p.patient_id = r.patient_id
  LEFT JOIN schedule s ON s.schedule_id = r.schedule_id LEFT JOIN doctor d ON d.doctor_id = s.doctor_id
), seen AS (
  SELECT a.user_id, v.* FROM acc a JOIN v ON a.cls = 'admin'
  UNION ALL SELECT a.user_id, v.* FROM acc a JOIN v ON a.cls = 'doctor' AND v.doctor_id = a.doctor_id
  UNION ALL SELECT a.user_id, v.* FROM acc a JOIN v ON a.cls = 'patient' AND v.patient_id = a.patient_id
)
SELECT user_id, registration_id, patient_name, COALESCE(doctor_name, '未知医生') AS doctor_name,
       COALESCE(department, '-') AS department, COALESCE(STRFTIME(date, '%Y-%m-%d'), '未知日期') AS session_date,
       COALESCE(time_slot, '未知时间段') AS time_slot, visit_status, reg_time,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY reg_time DESC NULLS LAST, registration_id DESC) AS INTEGER)
         AS row_rank
FROM seen
