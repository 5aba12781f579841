-- Reference statement for DuckDB over the stored tables.
WITH ym AS (
    SELECT college_id, academic_program_name_id, year, avg(closing_rank) AS a,
           max(closing_rank) AS m, count(*) AS n
    FROM rankings WHERE gender = 'Gender-Neutral' AND seat_type = 'OPEN' AND quota IN ('AI', 'OS')
    GROUP BY college_id, academic_program_name_id, year
)
SELECT r.id, r.closing_rank - (coalesce(y1.m, 0) + coalesce(y2.m, 0)) / 2.0 AS delta_closing_rank_2yr_avg
FROM rankings r
LEFT JOIN ym y1 ON y1.college_id = r.college_id AND y1.academic_program_name_id = r.academic_program_name_id AND y1.year = r.year - 1
LEFT JOIN ym y2 ON y2.college_id = r.college_id AND y2.academic_program_name_id = r.academic_program_name_id AND y2.year = r.year - 2
WHERE r.gender = 'Gender-Neutral' AND r.seat_type = 'OPEN' AND r.quota IN ('AI', 'OS')
