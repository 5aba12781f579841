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
SELECT DISTINCT college_name, academic_program_name, 2025 AS year, 6 AS round,
       max(year) OVER (PARTITION BY college_name, academic_program_name) AS last_year,
       last_value(closing_rank IGNORE NULLS) OVER (PARTITION BY college_name, academic_program_name ORDER BY year, round, opening_rank NULLS FIRST, closing_rank NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_closing_rank,
       last_value(prev_imputed IGNORE NULLS) OVER (PARTITION BY college_name, academic_program_name ORDER BY year, round, opening_rank NULLS FIRST, closing_rank NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_prev_year_closing_rank,
       last_value(delta_closing_rank_1yr IGNORE NULLS) OVER (PARTITION BY college_name, academic_program_name ORDER BY year, round, opening_rank NULLS FIRST, closing_rank NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_delta_closing_rank_1yr,
       last_value(round_relative_rank_diff IGNORE NULLS) OVER (PARTITION BY college_name, academic_program_name ORDER BY year, round, opening_rank NULLS FIRST, closing_rank NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_round_relative_rank_diff,
       last_value(weighted_moving_avg IGNORE NULLS) OVER (PARTITION BY college_name, academic_program_name ORDER BY year, round, opening_rank NULLS FIRST, closing_rank NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_weighted_moving_avg
FROM imp
