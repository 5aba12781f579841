-- Reference statement for DuckDB over the stored tables.
SELECT c.name AS college_name, p.name AS academic_program_name, r.year, r.round,
       r.opening_rank, r.closing_rank, count(*) AS rows, list_sort(list(DISTINCT r.quota)) AS quotas
FROM rankings r
JOIN colleges c ON r.college_id = c.id
LEFT JOIN academic_programs p ON r.academic_program_name_id = p.id
WHERE r.gender = 'Gender-Neutral' AND r.seat_type = 'OPEN' AND r.quota IN ('AI', 'OS') AND c.name IS NOT NULL AND NOT contains(translate(c.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'indian institute of technology')
GROUP BY c.name, p.name, r.year, r.round, r.opening_rank, r.closing_rank
