-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history})
, r AS (
    SELECT *, row_number() OVER (PARTITION BY college_name, academic_program_name
        ORDER BY abs(closing_rank - 25000), year, round, opening_rank NULLS FIRST, closing_rank NULLS FIRST) AS k
    FROM hist WHERE is_final_round = 1 AND closing_rank IS NOT NULL
)
SELECT college_name, academic_program_name, year, closing_rank FROM r WHERE k = 1
