-- sessions, visits by status and records per doctor
WITH s AS (SELECT doctor_id, COUNT(*) AS sessions FROM schedule GROUP BY doctor_id),
v AS (
  SELECT s.doctor_id,
         SUM(CASE WHEN r.visit_status = '待就诊' THEN 1 ELSE 0 END) AS waiting,
         SUM(CASE WHEN r.visit_status = '已就诊' THEN 1 ELSE 0 END) AS visited,
         SUM(CASE WHEN r.visit_status = '已取消' THEN 1 ELSE 0 END) AS cancelled,
         SUM(CASE WHEN r.visit_status IS NULL OR r.visit_status NOT IN ('待就诊', '已就诊', '已取消') THEN 1 ELSE 0 END)
           AS other_status,
         SUM(CASE WHEN m.registration_id IS NOT NULL THEN 1 ELSE 0 END) AS records
  FROM registration r JOIN schedule s ON s.schedule_id = r.schedule_id
  LEFT JOIN (SELECT DISTINCT registration_id FROM medical_record) m ON m.registration_id = r.registration_id
  GROUP BY s.doctor_id
)
SELECT d.doctor_id, COALESCE(s.sessions, 0) AS sessions, COALESCE(v.waiting, 0) AS waiting,
       COALESCE(v.visited, 0) AS visited, COALESCE(v.cancelled, 0) AS cancelled,
       COALESCE(v.other_status, 0) AS other_status, COALESCE(v.records, 0) AS records
FROM doctor d LEFT JOIN s ON s.doctor_id = d.doctor_id LEFT JOIN v ON v.doctor_id = d.doctor_id
