-- sessions sharing doctor, date and slot with another session
SELECT schedule_id, doctor_id, date, time_slot, clash_count FROM (
  SELECT schedule_id, doctor_id, date, time_slot,
         COUNT(*) OVER (PARTITION BY doctor_id, date, time_slot) - 1 AS clash_count
  FROM schedule WHERE doctor_id IS NOT NULL AND date IS NOT NULL AND time_slot IS NOT NULL
) WHERE clash_count > 0
