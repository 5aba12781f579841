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
SELECT college_id, academic_program_name_id, year, CAST(year_rank AS INTEGER) AS year_rank FROM yr
