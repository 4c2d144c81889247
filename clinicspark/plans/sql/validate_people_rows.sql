-- form-rule violations of every doctor and patient
WITH d AS (
  SELECT 'doctor' AS kind, doctor_id AS row_key, [
    CASE WHEN name IS NULL OR regexp_full_match(name, '[\s\x{3000}]*') THEN 'name:required'
         WHEN length(name) > 50 THEN 'name:too_long' END,
    CASE WHEN gender IS NULL OR regexp_full_match(gender, '[\s\x{3000}]*') THEN 'gender:required'
         WHEN length(gender) > 10 THEN 'gender:too_long' END,
    CASE WHEN title IS NULL OR regexp_full_match(title, '[\s\x{3000}]*') THEN 'title:required'
         WHEN length(title) > 50 THEN 'title:too_long' END,
    CASE WHEN department IS NULL OR regexp_full_match(department, '[\s\x{3000}]*') THEN 'department:required'
         WHEN length(department) > 50 THEN 'department:too_long' END,
    CASE WHEN phone IS NULL OR regexp_full_match(phone, '[\s\x{3000}]*') THEN 'phone:required'
         WHEN length(phone) > 20 THEN 'phone:too_long' END,
    CASE WHEN status IS NULL OR regexp_full_match(status, '[\s\x{3000}]*') THEN 'status:required'
         WHEN length(status) > 20 THEN 'status:too_long' END
  ] AS v FROM doctor
), p AS (
  SELECT 'patient' AS kind, patient_id AS row_key, [
    CASE WHEN name IS NULL OR regexp_full_match(name, '[\s\x{3000}]*') THEN 'name:required'
         WHEN length(name) > 50 THEN 'name:too_long' END,
    CASE WHEN gender IS NULL OR regexp_full_match(gender, '[\s\x{3000}]*') THEN 'gender:required'
         WHEN length(gender) > 10 THEN 'gender:too_long' END,
    CASE WHEN birth_date IS NULL THEN 'birth_date:required' END,
    CASE WHEN contact IS NULL OR regexp_full_match(contact, '[\s\x{3000}]*') THEN 'contact:required'
         WHEN length(contact) > 20 THEN 'contact:too_long' END,
    CASE WHEN id_card IS NULL OR regexp_full_match(id_card, '[\s\x{3000}]*') THEN 'id_card:required'
         WHEN length(id_card) > 20 THEN 'id_card:too_long' END,
    CASE WHEN insurance_card IS NULL OR regexp_full_match(insurance_card, '[\s\x{3000}]*') THEN 'insurance_card:required'
         WHEN length(insurance_card) > 20 THEN 'insurance_card:too_long' END,
    CASE WHEN insurance_balance IS NULL OR insurance_balance = 0 THEN 'insurance_balance:required' END
  ] AS v FROM patient
)
SELECT kind, row_key, list_sort(list_filter(v, lambda x: x IS NOT NULL)) AS violations FROM d
UNION ALL
SELECT kind, row_key, list_sort(list_filter(v, lambda x: x IS NOT NULL)) FROM p
