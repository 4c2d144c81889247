-- form-rule violations of every session, including that its doctor is active
WITH a AS (SELECT DISTINCT doctor_id FROM doctor WHERE status = '在职'),
s AS (
  SELECT s.schedule_id AS row_key, [
    CASE WHEN s.doctor_id IS NULL OR s.doctor_id = 0 THEN 'doctor_id:required'
         WHEN NOT EXISTS (SELECT 1 FROM a WHERE a.doctor_id = s.doctor_id) THEN 'doctor_id:range' END,
    CASE WHEN s.date IS NULL THEN 'date:required' END,
    CASE WHEN s.time_slot IS NULL OR regexp_full_match(s.time_slot, '[\s\x{3000}]*') THEN 'time_slot:required'
         WHEN s.time_slot NOT IN ('上午', '下午', '晚上') THEN 'time_slot:range' END,
    CASE WHEN s.room_address IS NULL OR regexp_full_match(s.room_address, '[\s\x{3000}]*') THEN 'room_address:required'
         WHEN length(s.room_address) > 100 THEN 'room_address:too_long' END,
    CASE WHEN s.reg_fee IS NULL OR s.reg_fee = 0 THEN 'reg_fee:required' WHEN s.reg_fee < 0 THEN 'reg_fee:range' END,
    CASE WHEN s.total_slots IS NULL OR s.total_slots = 0 THEN 'total_slots:required'
         WHEN s.total_slots < 1 THEN 'total_slots:range' END
  ] AS v FROM schedule s
)
SELECT row_key, list_sort(list_filter(v, lambda x: x IS NOT NULL)) AS violations FROM s
