-- Reference statement for DuckDB over the stored tables.
SELECT college_id, academic_program_name_id, year, avg(closing_rank) AS avg_closing_rank,
       max(closing_rank) AS max_closing_rank, count(*) AS segment_rows
FROM rankings WHERE gender = 'Gender-Neutral' AND seat_type = 'OPEN' AND quota IN ('AI', 'OS')
GROUP BY college_id, academic_program_name_id, year
