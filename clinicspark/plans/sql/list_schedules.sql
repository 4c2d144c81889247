-- sessions each account may see: all for admins, own for doctors
WITH acc AS (
  SELECT u.id AS user_id,
         CASE WHEN u.role = 'admin' THEN 'admin' WHEN u.role = 'doctor' THEN 'doctor' ELSE 'patient' END AS cls,
         (SELECT MIN(d.doctor_id) FROM doctor d WHERE d.user_id = u.id) AS doctor_id
  FROM sys_user u
), s AS (
  SELECT s.schedule_id, s.doctor_id, d.name AS doctor_name, d.department, s.date, s.time_slot, s.room_address,
         s.reg_fee, s.total_slots, s.remain_slots
  FROM schedule s LEFT JOIN doctor d ON d.doctor_id = s.doctor_id
)
SELECT a.user_id, s.* FROM acc a JOIN s ON a.cls = 'admin'
UNION ALL
SELECT a.user_id, s.* FROM acc a JOIN s ON a.cls = 'doctor' AND s.doctor_id = a.doctor_id
