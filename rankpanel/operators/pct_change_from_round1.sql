-- Reference statement for DuckDB over the stored tables.
WITH first_any AS (
    SELECT college_id, academic_program_name_id, year, round, arg_min_null(closing_rank, id) AS c
    FROM rankings GROUP BY college_id, academic_program_name_id, year, round
),
first_seg AS (
    SELECT college_id, academic_program_name_id, year, round, arg_min_null(closing_rank, id) AS c
    FROM rankings WHERE gender = 'Gender-Neutral' AND seat_type = 'OPEN' AND quota IN ('AI', 'OS') GROUP BY college_id, academic_program_name_id, year, round
)
SELECT r.id,
       CASE WHEN r.round = 1 THEN 0.0
            ELSE (r.closing_rank - fa.c) * CAST(100.0 AS DOUBLE) / nullif(fa.c, 0) END AS pct_first_row,
       CASE WHEN r.round = 1 THEN 0.0
            ELSE (r.closing_rank - fs.c) * CAST(100.0 AS DOUBLE) / nullif(fs.c, 0) END AS pct_same_segment
FROM rankings r
LEFT JOIN first_any fa ON fa.college_id = r.college_id AND fa.academic_program_name_id = r.academic_program_name_id AND fa.year = r.year AND fa.round = 1
LEFT JOIN first_seg fs ON fs.college_id = r.college_id AND fs.academic_program_name_id = r.academic_program_name_id AND fs.year = r.year AND fs.round = 1
WHERE r.gender = 'Gender-Neutral' AND r.seat_type = 'OPEN' AND r.quota IN ('AI', 'OS')
