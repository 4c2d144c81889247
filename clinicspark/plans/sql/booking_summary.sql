-- confirmation summary of every booking with fallback labels
SELECT r.registration_id, p.name AS patient_name, COALESCE(d.name, '未知医生') AS doctor_name,
       COALESCE(d.department, '-') AS department, COALESCE(STRFTIME(s.date, '%Y-%m-%d'), '未知日期') AS session_date,
       CASE WHEN s.date IS NULL THEN NULL ELSE ['周一','周二','周三','周四','周五','周六','周日'][ISODOW(s.date)] END AS weekday,
       COALESCE(s.time_slot, '未知时间段') AS time_slot, s.room_address, s.reg_fee, r.visit_status
FROM registration r LEFT JOIN patient p ON p.patient_id = r.patient_id
LEFT JOIN schedule s ON s.schedule_id = r.schedule_id LEFT JOIN doctor d ON d.doctor_id = s.doctor_id
