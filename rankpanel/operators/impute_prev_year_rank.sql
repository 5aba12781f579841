-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history})
, imp AS (
    SELECT h.*, coalesce(h.prev_year_closing_rank,
                         CASE WHEN h.academic_program_name IS NOT NULL THEN e.m END,
                         (SELECT avg(closing_rank) FROM hist)) AS prev_imputed
    FROM hist h
    LEFT JOIN (SELECT college_name, academic_program_name, avg(closing_rank) AS m FROM hist
               WHERE academic_program_name IS NOT NULL GROUP BY 1, 2) e
      ON e.college_name = h.college_name AND e.academic_program_name = h.academic_program_name
)
SELECT college_name, academic_program_name, year, round, opening_rank, closing_rank,
       prev_imputed AS prev_year_closing_rank
FROM imp
