-- Reference statement for DuckDB over the stored tables.
SELECT year, round, college_id, academic_program_name_id, quota, seat_type, gender,
       count(*) AS rows, count(DISTINCT closing_rank) AS distinct_closing, min(id) AS first_id,
       max(id) AS last_id
FROM rankings
GROUP BY year, round, college_id, academic_program_name_id, quota, seat_type, gender
HAVING count(*) >= 2
