-- Reference statement for DuckDB over the stored tables.
SELECT 'college' AS kind, r.college_id AS missing_id, count(*) AS rows,
       min(r.year) AS first_year, max(r.year) AS last_year
FROM rankings r WHERE r.college_id NOT IN (SELECT id FROM colleges)
GROUP BY r.college_id
UNION ALL
SELECT 'program', r.academic_program_name_id, count(*), min(r.year), max(r.year)
FROM rankings r WHERE r.academic_program_name_id NOT IN (SELECT id FROM academic_programs)
GROUP BY r.academic_program_name_id
