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
SELECT 'opening_rank' AS column_name, count(opening_rank) AS n, avg(opening_rank) AS mean, stddev_pop(opening_rank) AS stddev, CASE WHEN stddev_pop(opening_rank) = 0 THEN 1.0 ELSE stddev_pop(opening_rank) END AS scale FROM imp
UNION ALL
SELECT 'closing_rank' AS column_name, count(closing_rank) AS n, avg(closing_rank) AS mean, stddev_pop(closing_rank) AS stddev, CASE WHEN stddev_pop(closing_rank) = 0 THEN 1.0 ELSE stddev_pop(closing_rank) END AS scale FROM imp
UNION ALL
SELECT 'prev_year_closing_rank' AS column_name, count(prev_imputed) AS n, avg(prev_imputed) AS mean, stddev_pop(prev_imputed) AS stddev, CASE WHEN stddev_pop(prev_imputed) = 0 THEN 1.0 ELSE stddev_pop(prev_imputed) END AS scale FROM imp
UNION ALL
SELECT 'delta_closing_rank_1yr' AS column_name, count(delta_closing_rank_1yr) AS n, avg(delta_closing_rank_1yr) AS mean, stddev_pop(delta_closing_rank_1yr) AS stddev, CASE WHEN stddev_pop(delta_closing_rank_1yr) = 0 THEN 1.0 ELSE stddev_pop(delta_closing_rank_1yr) END AS scale FROM imp
UNION ALL
SELECT 'delta_closing_rank_2yr_avg' AS column_name, count(delta_closing_rank_2yr_avg) AS n, avg(delta_closing_rank_2yr_avg) AS mean, stddev_pop(delta_closing_rank_2yr_avg) AS stddev, CASE WHEN stddev_pop(delta_closing_rank_2yr_avg) = 0 THEN 1.0 ELSE stddev_pop(delta_closing_rank_2yr_avg) END AS scale FROM imp
UNION ALL
SELECT 'round_relative_rank_diff' AS column_name, count(round_relative_rank_diff) AS n, avg(round_relative_rank_diff) AS mean, stddev_pop(round_relative_rank_diff) AS stddev, CASE WHEN stddev_pop(round_relative_rank_diff) = 0 THEN 1.0 ELSE stddev_pop(round_relative_rank_diff) END AS scale FROM imp
UNION ALL
SELECT 'closing_rank_percent_change_from_round1' AS column_name, count(closing_rank_percent_change_from_round1) AS n, avg(closing_rank_percent_change_from_round1) AS mean, stddev_pop(closing_rank_percent_change_from_round1) AS stddev, CASE WHEN stddev_pop(closing_rank_percent_change_from_round1) = 0 THEN 1.0 ELSE stddev_pop(closing_rank_percent_change_from_round1) END AS scale FROM imp
UNION ALL
SELECT 'mean_closing_rank_last_2yrs' AS column_name, count(mean_closing_rank_last_2yrs) AS n, avg(mean_closing_rank_last_2yrs) AS mean, stddev_pop(mean_closing_rank_last_2yrs) AS stddev, CASE WHEN stddev_pop(mean_closing_rank_last_2yrs) = 0 THEN 1.0 ELSE stddev_pop(mean_closing_rank_last_2yrs) END AS scale FROM imp
UNION ALL
SELECT 'weighted_moving_avg' AS column_name, count(weighted_moving_avg) AS n, avg(weighted_moving_avg) AS mean, stddev_pop(weighted_moving_avg) AS stddev, CASE WHEN stddev_pop(weighted_moving_avg) = 0 THEN 1.0 ELSE stddev_pop(weighted_moving_avg) END AS scale FROM imp
