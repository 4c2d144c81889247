-- visited registrations without a medical record, with their department
SELECT r.registration_id, r.patient_id, r.schedule_id, d.department
FROM registration r LEFT JOIN schedule s ON s.schedule_id = r.schedule_id LEFT JOIN doctor d ON d.doctor_id = s.doctor_id
WHERE r.visit_status = '已就诊'
  AND NOT EXISTS (SELECT 1 FROM medical_record m WHERE m.registration_id = r.registration_id)
