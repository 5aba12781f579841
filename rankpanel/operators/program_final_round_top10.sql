-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history})
, v AS (
    SELECT academic_program_name, year, college_name, min(closing_rank) AS closing_rank
    FROM hist WHERE is_final_round = 1
    GROUP BY academic_program_name, year, college_name
    HAVING min(closing_rank) IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY academic_program_name, year
                                 ORDER BY closing_rank, college_name) AS position FROM v
)
SELECT academic_program_name, year, CAST(position AS INTEGER) AS position, college_name, closing_rank
FROM r WHERE position <= 10
