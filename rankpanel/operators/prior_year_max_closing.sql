-- Reference statement for DuckDB over the stored tables.
WITH ym AS (
    SELECT college_id, academic_program_name_id, year, avg(closing_rank) AS a,
           max(closing_rank) AS m, count(*) AS n
    FROM rankings WHERE gender = 'Gender-Neutral' AND seat_type = 'OPEN' AND quota IN ('AI', 'OS')
    GROUP BY college_id, academic_program_name_id, year
)
SELECT y.college_id, y.academic_program_name_id, y.year, y1.m AS prev_year_max, y2.m AS prev2_year_max
FROM ym y
LEFT JOIN ym y1 ON y1.college_id = y.college_id AND y1.academic_program_name_id = y.academic_program_name_id AND y1.year = y.year - 1
LEFT JOIN ym y2 ON y2.college_id = y.college_id AND y2.academic_program_name_id = y.academic_program_name_id AND y2.year = y.year - 2
