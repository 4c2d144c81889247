-- sorted distinct titles that are not blank
SELECT title, CAST(ROW_NUMBER() OVER (ORDER BY title COLLATE "C") AS INTEGER) AS sort_rank
FROM (SELECT DISTINCT title FROM doctor
      WHERE title IS NOT NULL AND title <> '' AND NOT regexp_full_match(title, '[\s\x{3000}]+'))
