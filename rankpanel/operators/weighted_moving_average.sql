-- Reference statement for DuckDB over the stored tables.
WITH ym AS (
    SELECT college_id, academic_program_name_id, year, avg(closing_rank) AS a,
           max(closing_rank) AS m, count(*) AS n
    FROM rankings WHERE gender = 'Gender-Neutral' AND seat_type = 'OPEN' AND quota IN ('AI', 'OS')
    GROUP BY college_id, academic_program_name_id, year
),
yr AS (
    SELECT y.*, (SELECT count(*) FROM ym z WHERE z.college_id = y.college_id
                 AND z.academic_program_name_id = y.academic_program_name_id
                 AND z.year <= y.year) AS year_rank
    FROM ym y
)
SELECT y.college_id, y.academic_program_name_id, y.year,
       CASE WHEN y.year_rank = 1 THEN NULL
            WHEN y.year_rank = 2 THEN y1.a
            ELSE CAST(0.6 AS DOUBLE) * y1.a + CAST(0.4 AS DOUBLE) * y2.a END AS weighted_moving_avg
FROM yr y
LEFT JOIN ym y1 ON y1.college_id = y.college_id AND y1.academic_program_name_id = y.academic_program_name_id AND y1.year = y.year - 1
LEFT JOIN ym y2 ON y2.college_id = y.college_id AND y2.academic_program_name_id = y.academic_program_name_id AND y2.year = y.year - 2
