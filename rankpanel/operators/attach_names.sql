-- Reference statement for DuckDB over the stored tables.
SELECT r.id, c.name AS college_name, p.name AS academic_program_name
FROM rankings r
LEFT JOIN colleges c ON r.college_id = c.id
LEFT JOIN academic_programs p ON r.academic_program_name_id = p.id
