-- active doctors by name with their two display labels
SELECT doctor_id, name,
       COALESCE(name, 'None') || ' (' || COALESCE(department, 'None') || ')' AS short_label,
       COALESCE(name, 'None') || ' | ' || COALESCE(department, 'None') || ' | ' || COALESCE(title, 'None') AS long_label,
       CAST(ROW_NUMBER() OVER (ORDER BY name COLLATE "C" NULLS FIRST, doctor_id) AS INTEGER) AS name_rank
FROM doctor WHERE status = '在职'
