-- seven-day by three-slot grid per department with open sessions
WITH depts AS (SELECT DISTINCT department FROM doctor WHERE department IS NOT NULL AND department <> ''),
cells AS (
  SELECT department, CAST(DATE '2026-03-16' + INTERVAL (i) DAY AS DATE) AS date, slot AS time_slot, k AS slot_order
  FROM depts, range(7) AS r(i), (VALUES ('上午', 1), ('下午', 2), ('晚上', 3)) AS s(slot, k)
),
open AS (
  SELECT d.department, s.date, s.time_slot, LIST(s.schedule_id ORDER BY s.schedule_id) AS ids
  FROM schedule s JOIN doctor d ON d.doctor_id = s.doctor_id
  WHERE s.remain_slots > 0 AND s.time_slot IN ('上午', '下午', '晚上')
    AND s.date BETWEEN DATE '2026-03-16' AND DATE '2026-03-22'
  GROUP BY d.department, s.date, s.time_slot
)
SELECT c.department, c.date, c.time_slot,
       CASE WHEN c.date = DATE '2026-03-16' THEN '今天'
            ELSE ['周一','周二','周三','周四','周五','周六','周日'][ISODOW(c.date)] END AS day_label,
       c.slot_order, COALESCE(o.ids, []) AS schedule_ids
FROM cells c LEFT JOIN open o ON o.department = c.department AND o.date = c.date AND o.time_slot = c.time_slot
