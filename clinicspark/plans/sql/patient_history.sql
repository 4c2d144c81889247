-- each linked account's live visits, newest first
SELECT u.id AS user_id, r.registration_id, p.name AS patient_name, r.reg_time, r.visit_status, s.date, s.time_slot,
       d.department, d.name AS doctor_name,
       CAST(ROW_NUMBER() OVER (PARTITION BY u.id ORDER BY r.reg_time DESC NULLS LAST, r.registration_id DESC) AS INTEGER)
         AS row_rank
FROM sys_user u JOIN patient p ON p.patient_id = u.patient_id
JOIN registration r ON r.patient_id = p.patient_id
LEFT JOIN schedule s ON s.schedule_id = r.schedule_id LEFT JOIN doctor d ON d.doctor_id = s.doctor_id
WHERE r.visit_status IS NOT NULL AND r.visit_status <> '已取消'
