-- sorted distinct departments, not NULL and not empty
SELECT department, CAST(ROW_NUMBER() OVER (ORDER BY department COLLATE "C") AS INTEGER) AS sort_rank
FROM (SELECT DISTINCT department FROM doctor WHERE department IS NOT NULL AND department <> '')
