-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history})
SELECT college_name, academic_program_name, year, count(*) AS observations,
       count(DISTINCT round) AS rounds, min(closing_rank) AS min_closing, max(closing_rank) AS max_closing,
       max(CASE WHEN is_final_round = 1 THEN closing_rank END) AS final_closing
FROM hist GROUP BY college_name, academic_program_name, year
