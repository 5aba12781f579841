-- Reference statement for DuckDB over the stored tables.
WITH ym AS (
    SELECT college_id, academic_program_name_id, year, avg(closing_rank) AS a,
           max(closing_rank) AS m, count(*) AS n
    FROM rankings WHERE gender = 'Gender-Neutral' AND seat_type = 'OPEN' AND quota IN ('AI', 'OS')
    GROUP BY college_id, academic_program_name_id, year
)
SELECT r.id, c.name AS college_name, p.name AS academic_program_name, r.year, r.round, r.closing_rank,
       y1.m AS prev_year_closing_rank, r.closing_rank - y1.m AS delta_closing_rank_1yr
FROM rankings r
JOIN colleges c ON r.college_id = c.id
LEFT JOIN academic_programs p ON r.academic_program_name_id = p.id
LEFT JOIN ym y1 ON y1.college_id = r.college_id AND y1.academic_program_name_id = r.academic_program_name_id AND y1.year = r.year - 1
WHERE r.gender = 'Gender-Neutral' AND r.seat_type = 'OPEN' AND r.quota IN ('AI', 'OS') AND c.name IS NOT NULL AND NOT contains(translate(c.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'indian institute of technology')
