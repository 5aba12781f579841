-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history})
SELECT academic_program_name, year, count(*) AS n, median(closing_rank) AS median
FROM hist WHERE is_final_round = 1 AND closing_rank IS NOT NULL
GROUP BY academic_program_name, year
