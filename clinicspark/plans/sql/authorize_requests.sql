-- access decision for every distinct logged request by the role rules
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
x AS (
  SELECT r.request_id, r.user_id, r.action, u.id IS NOT NULL AS known, COALESCE(u.role, '') AS role,
         u.patient_id AS acc_patient, g.registration_id IS NOT NULL AS reg_found, g.patient_id AS reg_patient,
         d.user_id AS doctor_user, p.payment_id IS NOT NULL AS pay_found, pg.patient_id AS pay_patient,
         r.registration_id, r.payment_id, b.schedule_id IS NOT NULL AS session_found, a.patient_id IS NOT NULL AS has_patient
  FROM r LEFT JOIN sys_user u ON u.id = r.user_id
  LEFT JOIN registration g ON g.registration_id = r.registration_id
  LEFT JOIN schedule s ON s.schedule_id = g.schedule_id LEFT JOIN doctor d ON d.doctor_id = s.doctor_id
  LEFT JOIN schedule b ON b.schedule_id = r.schedule_id LEFT JOIN patient a ON a.patient_id = u.patient_id
  LEFT JOIN payment p ON p.payment_id = r.payment_id LEFT JOIN registration pg ON pg.registration_id = p.registration_id
)
SELECT request_id, user_id, action,
  COALESCE(user_id IS NOT NULL AND known AND
    CASE WHEN action IN ('pay', 'view_payment') THEN pay_found
         WHEN action IN ('maintain', 'view_calendar') THEN TRUE
         WHEN action = 'book' THEN session_found
         ELSE reg_found END AND
    CASE action
      WHEN 'book' THEN has_patient
      WHEN 'view_record' THEN role = 'admin' OR (role = 'patient' AND acc_patient = reg_patient)
      WHEN 'view_history' THEN role = 'patient' AND acc_patient = reg_patient
      WHEN 'view_confirmation' THEN acc_patient = reg_patient
      WHEN 'cancel' THEN role <> 'patient' OR acc_patient = reg_patient
      WHEN 'invoice' THEN role <> 'patient' OR acc_patient = reg_patient
      WHEN 'consult' THEN role = 'doctor' AND doctor_user = user_id
      WHEN 'save' THEN role = 'doctor' AND doctor_user = user_id
      WHEN 'pay' THEN role = 'patient' AND acc_patient = pay_patient
      WHEN 'view_payment' THEN role = 'patient' AND acc_patient = pay_patient
      WHEN 'maintain' THEN role = 'admin'
      WHEN 'view_calendar' THEN TRUE
      ELSE FALSE END, FALSE) AS allowed
FROM x
