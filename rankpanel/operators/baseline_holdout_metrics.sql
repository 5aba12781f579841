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
), s AS (
    SELECT avg(closing_rank) AS mc, CASE WHEN stddev_pop(closing_rank) = 0 THEN 1.0 ELSE stddev_pop(closing_rank) END AS sc,
           avg(prev_imputed) AS mp, CASE WHEN stddev_pop(prev_imputed) = 0 THEN 1.0 ELSE stddev_pop(prev_imputed) END AS sp
    FROM imp
), t AS (
    SELECT (closing_rank - mc) / sc AS label, (prev_imputed - mp) / sp AS prediction
    FROM imp, s WHERE year = 2024 AND closing_rank IS NOT NULL
)
SELECT count(*) AS n, avg(abs(label - prediction)) AS mae, avg((label - prediction) ^ 2) AS mse,
       sqrt(avg((label - prediction) ^ 2)) AS rmse,
       1 - sum((label - prediction) ^ 2) / nullif(sum((label - (SELECT avg(label) FROM t)) ^ 2), 0) AS r2
FROM t
