-- header of every visit whose patient, session and doctor exist
SELECT r.registration_id, r.patient_id, p.name AS patient_name, p.gender, p.birth_date, p.id_card, p.contact,
       r.reg_time, d.name AS doctor_name, d.department, r.visit_status
FROM registration r
JOIN patient p ON p.patient_id = r.patient_id
JOIN schedule s ON s.schedule_id = r.schedule_id
JOIN doctor d ON d.doctor_id = s.doctor_id
