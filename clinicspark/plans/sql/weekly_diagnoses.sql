-- visits and patients per week, department and diagnosis named in a record
WITH n AS (
  SELECT DISTINCT registration_id, CAST(DATE_TRUNC('week', visit_time) AS DATE) AS week,
         TRIM(UNNEST(regexp_split_to_array(diagnosis, '[；;]')), E' \t\n\r\u3000') AS diagnosis
  FROM medical_record
)
SELECT n.week, COALESCE(NULLIF(TRIM(d.department, E' \t\n\r\u3000'), ''), '-') AS department, n.diagnosis,
       COUNT(*) AS visits, COUNT(DISTINCT r.patient_id) AS patients
FROM n LEFT JOIN registration r ON r.registration_id = n.registration_id
LEFT JOIN schedule s ON s.schedule_id = r.schedule_id LEFT JOIN doctor d ON d.doctor_id = s.doctor_id
WHERE n.diagnosis <> '' GROUP BY ALL
