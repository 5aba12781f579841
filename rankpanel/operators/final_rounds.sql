-- Reference statement for DuckDB over the stored tables.
SELECT college_id, academic_program_name_id, year, max(round) AS final_round,
       count(DISTINCT round) AS rounds
FROM rankings GROUP BY college_id, academic_program_name_id, year
