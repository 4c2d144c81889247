-- stored remaining slots against live bookings
WITH b AS (
  SELECT schedule_id, COUNT(*) AS n FROM registration
  WHERE visit_status IS NOT NULL AND visit_status <> '已取消' GROUP BY schedule_id
)
SELECT s.schedule_id, s.total_slots, s.remain_slots, COALESCE(b.n, 0) AS live_bookings,
       s.total_slots - COALESCE(b.n, 0) AS expected_remain,
       COALESCE(s.remain_slots <> s.total_slots - COALESCE(b.n, 0), TRUE) AS mismatch,
       COALESCE(s.remain_slots > s.total_slots, FALSE) AS over_total
FROM schedule s LEFT JOIN b ON b.schedule_id = s.schedule_id
