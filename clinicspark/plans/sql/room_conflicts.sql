-- sessions whose room is held at the same date and slot by a different doctor
WITH s AS (
  SELECT * FROM schedule
  WHERE doctor_id IS NOT NULL AND date IS NOT NULL AND time_slot IS NOT NULL AND room_address IS NOT NULL
)
SELECT a.schedule_id, a.doctor_id, a.date, a.time_slot, a.room_address, COUNT(DISTINCT b.doctor_id) AS other_doctors
FROM s a JOIN s b ON a.date = b.date AND a.time_slot = b.time_slot AND a.room_address = b.room_address
                 AND a.doctor_id <> b.doctor_id
GROUP BY a.schedule_id, a.doctor_id, a.date, a.time_slot, a.room_address
