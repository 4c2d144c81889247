-- lowest doctor per linked account
SELECT user_id, MIN(doctor_id) AS doctor_id, COUNT(*) AS doctors_linked FROM doctor WHERE user_id IS NOT NULL GROUP BY user_id
