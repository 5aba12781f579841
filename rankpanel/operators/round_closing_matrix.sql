-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history})
SELECT college_name, academic_program_name, year,
       max(CASE WHEN round = 1 THEN closing_rank END) AS round_1,
       max(CASE WHEN round = 2 THEN closing_rank END) AS round_2,
       max(CASE WHEN round = 3 THEN closing_rank END) AS round_3,
       max(CASE WHEN round = 4 THEN closing_rank END) AS round_4,
       max(CASE WHEN round = 5 THEN closing_rank END) AS round_5,
       max(CASE WHEN round = 6 THEN closing_rank END) AS round_6
FROM hist GROUP BY college_name, academic_program_name, year
