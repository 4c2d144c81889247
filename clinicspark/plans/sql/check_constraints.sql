-- every broken key, uniqueness, required-column and reference constraint of the stored tables
SELECT DISTINCT * FROM (
  SELECT 'sys_user' AS table_name, 'NULL_KEY' AS rule, 'id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM sys_user WHERE id IS NULL
  UNION ALL SELECT 'sys_user', 'DUPLICATE_KEY', 'id', CAST(id AS VARCHAR) FROM sys_user WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
  UNION ALL SELECT 'sys_user', 'NULL_REQUIRED', 'username', CAST(id AS VARCHAR) FROM sys_user WHERE username IS NULL
  UNION ALL SELECT 'sys_user', 'NULL_REQUIRED', 'password_hash', CAST(id AS VARCHAR) FROM sys_user WHERE password_hash IS NULL
  UNION ALL SELECT 'doctor' AS table_name, 'NULL_KEY' AS rule, 'doctor_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM doctor WHERE doctor_id IS NULL
  UNION ALL SELECT 'doctor', 'DUPLICATE_KEY', 'doctor_id', CAST(doctor_id AS VARCHAR) FROM doctor WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'patient' AS table_name, 'NULL_KEY' AS rule, 'patient_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM patient WHERE patient_id IS NULL
  UNION ALL SELECT 'patient', 'DUPLICATE_KEY', 'patient_id', CAST(patient_id AS VARCHAR) FROM patient WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'schedule' AS table_name, 'NULL_KEY' AS rule, 'schedule_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM schedule WHERE schedule_id IS NULL
  UNION ALL SELECT 'schedule', 'DUPLICATE_KEY', 'schedule_id', CAST(schedule_id AS VARCHAR) FROM schedule WHERE schedule_id IS NOT NULL GROUP BY schedule_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'registration' AS table_name, 'NULL_KEY' AS rule, 'registration_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM registration WHERE registration_id IS NULL
  UNION ALL SELECT 'registration', 'DUPLICATE_KEY', 'registration_id', CAST(registration_id AS VARCHAR) FROM registration WHERE registration_id IS NOT NULL GROUP BY registration_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'medical_record' AS table_name, 'NULL_KEY' AS rule, 'registration_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM medical_record WHERE registration_id IS NULL
  UNION ALL SELECT 'medical_record', 'DUPLICATE_KEY', 'registration_id', CAST(registration_id AS VARCHAR) FROM medical_record WHERE registration_id IS NOT NULL GROUP BY registration_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'medical_record', 'NULL_REQUIRED', 'visit_time', CAST(registration_id AS VARCHAR) FROM medical_record WHERE visit_time IS NULL
  UNION ALL SELECT 'drug' AS table_name, 'NULL_KEY' AS rule, 'drug_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM drug WHERE drug_id IS NULL
  UNION ALL SELECT 'drug', 'DUPLICATE_KEY', 'drug_id', CAST(drug_id AS VARCHAR) FROM drug WHERE drug_id IS NOT NULL GROUP BY drug_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'check_item' AS table_name, 'NULL_KEY' AS rule, 'item_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM check_item WHERE item_id IS NULL
  UNION ALL SELECT 'check_item', 'DUPLICATE_KEY', 'item_id', CAST(item_id AS VARCHAR) FROM check_item WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'payment' AS table_name, 'NULL_KEY' AS rule, 'payment_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM payment WHERE payment_id IS NULL
  UNION ALL SELECT 'payment', 'DUPLICATE_KEY', 'payment_id', CAST(payment_id AS VARCHAR) FROM payment WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'payment', 'NULL_REQUIRED', 'fee_type', CAST(payment_id AS VARCHAR) FROM payment WHERE fee_type IS NULL
  UNION ALL SELECT 'payment', 'NULL_REQUIRED', 'insurance_amount', CAST(payment_id AS VARCHAR) FROM payment WHERE insurance_amount IS NULL
  UNION ALL SELECT 'payment', 'NULL_REQUIRED', 'self_pay_amount', CAST(payment_id AS VARCHAR) FROM payment WHERE self_pay_amount IS NULL
  UNION ALL SELECT 'payment', 'NULL_REQUIRED', 'pay_method', CAST(payment_id AS VARCHAR) FROM payment WHERE pay_method IS NULL
  UNION ALL SELECT 'payment', 'NULL_REQUIRED', 'pay_time', CAST(payment_id AS VARCHAR) FROM payment WHERE pay_time IS NULL
  UNION ALL SELECT 'payment', 'NULL_REQUIRED', 'pay_status', CAST(payment_id AS VARCHAR) FROM payment WHERE pay_status IS NULL
  UNION ALL SELECT 'medication_detail' AS table_name, 'NULL_KEY' AS rule, 'detail_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM medication_detail WHERE detail_id IS NULL
  UNION ALL SELECT 'medication_detail', 'DUPLICATE_KEY', 'detail_id', CAST(detail_id AS VARCHAR) FROM medication_detail WHERE detail_id IS NOT NULL GROUP BY detail_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'medication_detail', 'NULL_REQUIRED', 'quantity', CAST(detail_id AS VARCHAR) FROM medication_detail WHERE quantity IS NULL
  UNION ALL SELECT 'check_detail' AS table_name, 'NULL_KEY' AS rule, 'check_id' AS column_name, CAST(NULL AS VARCHAR) AS value FROM check_detail WHERE check_id IS NULL
  UNION ALL SELECT 'check_detail', 'DUPLICATE_KEY', 'check_id', CAST(check_id AS VARCHAR) FROM check_detail WHERE check_id IS NOT NULL GROUP BY check_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'check_detail', 'NULL_REQUIRED', 'quantity', CAST(check_id AS VARCHAR) FROM check_detail WHERE quantity IS NULL
  UNION ALL SELECT 'sys_user', 'DUPLICATE_USERNAME', 'username', username FROM sys_user WHERE username IS NOT NULL GROUP BY username HAVING COUNT(*) > 1
  UNION ALL SELECT 'sys_user', 'DANGLING', 'patient_id', CAST(c.id AS VARCHAR) FROM sys_user c WHERE c.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient p WHERE p.patient_id = c.patient_id)
  UNION ALL SELECT 'doctor', 'DANGLING', 'user_id', CAST(c.doctor_id AS VARCHAR) FROM doctor c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sys_user p WHERE p.id = c.user_id)
  UNION ALL SELECT 'schedule', 'DANGLING', 'doctor_id', CAST(c.schedule_id AS VARCHAR) FROM schedule c WHERE c.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctor p WHERE p.doctor_id = c.doctor_id)
  UNION ALL SELECT 'registration', 'DANGLING', 'patient_id', CAST(c.registration_id AS VARCHAR) FROM registration c WHERE c.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient p WHERE p.patient_id = c.patient_id)
  UNION ALL SELECT 'registration', 'DANGLING', 'schedule_id', CAST(c.registration_id AS VARCHAR) FROM registration c WHERE c.schedule_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM schedule p WHERE p.schedule_id = c.schedule_id)
  UNION ALL SELECT 'medical_record', 'DANGLING', 'registration_id', CAST(c.registration_id AS VARCHAR) FROM medical_record c WHERE c.registration_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM registration p WHERE p.registration_id = c.registration_id)
  UNION ALL SELECT 'payment', 'DANGLING', 'registration_id', CAST(c.payment_id AS VARCHAR) FROM payment c WHERE c.registration_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM registration p WHERE p.registration_id = c.registration_id)
  UNION ALL SELECT 'medication_detail', 'DANGLING', 'registration_id', CAST(c.detail_id AS VARCHAR) FROM medication_detail c WHERE c.registration_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM medical_record p WHERE p.registration_id = c.registration_id)
  UNION ALL SELECT 'medication_detail', 'DANGLING', 'drug_id', CAST(c.detail_id AS VARCHAR) FROM medication_detail c WHERE c.drug_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drug p WHERE p.drug_id = c.drug_id)
  UNION ALL SELECT 'check_detail', 'DANGLING', 'registration_id', CAST(c.check_id AS VARCHAR) FROM check_detail c WHERE c.registration_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM medical_record p WHERE p.registration_id = c.registration_id)
  UNION ALL SELECT 'check_detail', 'DANGLING', 'item_id', CAST(c.check_id AS VARCHAR) FROM check_detail c WHERE c.item_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM check_item p WHERE p.item_id = c.item_id)
)
