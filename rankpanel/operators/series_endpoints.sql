-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history})
, r AS (
    SELECT *, row_number() OVER (PARTITION BY college_name, academic_program_name
        ORDER BY year DESC, round DESC, opening_rank DESC NULLS LAST, closing_rank DESC NULLS LAST) AS k
    FROM hist WHERE is_final_round = 1
)
SELECT college_name, academic_program_name, year, closing_rank FROM r WHERE k = 1
