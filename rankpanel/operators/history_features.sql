-- History table of the cut-off panel, written with joins on calendar offsets
-- and per-round lookup tables (no window frames), as an independent statement
-- of what the Spark operator computes. Runs on DuckDB over the tables
-- rankings, colleges and academic_programs.
WITH seg AS (
    SELECT * FROM rankings
    WHERE gender = 'Gender-Neutral' AND seat_type = 'OPEN' AND quota IN ('AI', 'OS')
),
ym AS (
    SELECT college_id, academic_program_name_id, year,
           avg(closing_rank) AS a, max(closing_rank) AS m
    FROM seg GROUP BY college_id, academic_program_name_id, year
),
yr AS (
    SELECT y.*, (SELECT count(*) FROM ym z
                 WHERE z.college_id = y.college_id
                   AND z.academic_program_name_id = y.academic_program_name_id
                   AND z.year <= y.year) AS year_rank
    FROM ym y
),
first_any AS (
    SELECT college_id, academic_program_name_id, year, round,
           arg_min_null(closing_rank, id) AS c
    FROM rankings GROUP BY college_id, academic_program_name_id, year, round
),
first_seg AS (
    SELECT college_id, academic_program_name_id, year, round,
           arg_min_null(closing_rank, id) AS c
    FROM seg GROUP BY college_id, academic_program_name_id, year, round
),
final_r AS (
    SELECT college_id, academic_program_name_id, year, max(round) AS fr
    FROM rankings GROUP BY college_id, academic_program_name_id, year
),
named AS (
    SELECT s.id, s.college_id, s.academic_program_name_id, s.year, s.round,
           s.opening_rank, s.closing_rank, c.name AS college_name,
           p.name AS academic_program_name
    FROM seg s
    JOIN colleges c ON s.college_id = c.id
    LEFT JOIN academic_programs p ON s.academic_program_name_id = p.id
    WHERE c.name IS NOT NULL
      AND NOT contains(translate(c.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                 'abcdefghijklmnopqrstuvwxyz'),
                       'indian institute of technology')
),
grp AS (
    SELECT n.college_name, n.academic_program_name, n.year, n.round, n.opening_rank, n.closing_rank,
           min(n.id) AS first_id, max(y1.m) AS m1, max(y2.m) AS m2
    FROM named n
    LEFT JOIN ym y1 ON y1.college_id = n.college_id
        AND y1.academic_program_name_id = n.academic_program_name_id AND y1.year = n.year - 1
    LEFT JOIN ym y2 ON y2.college_id = n.college_id
        AND y2.academic_program_name_id = n.academic_program_name_id AND y2.year = n.year - 2
    GROUP BY n.college_name, n.academic_program_name, n.year, n.round, n.opening_rank, n.closing_rank
),
obs AS (
    SELECT g.*, n.college_id, n.academic_program_name_id
    FROM grp g JOIN named n ON n.id = g.first_id
)
SELECT
    o.year, o.round, o.opening_rank, o.closing_rank,
    o.m1 AS prev_year_closing_rank,
    o.closing_rank - o.m1 AS delta_closing_rank_1yr,
    o.closing_rank - (coalesce(o.m1, 0) + coalesce(o.m2, 0)) / 2.0 AS delta_closing_rank_2yr_avg,
    CASE WHEN o.round = f.fr THEN 1 ELSE 0 END AS is_final_round,
    CASE WHEN o.round = 1 THEN NULL ELSE o.closing_rank - pr.c END AS round_relative_rank_diff,
    CASE WHEN o.round = 1 THEN 0.0
         ELSE (o.closing_rank - r1.c) * CAST(100.0 AS DOUBLE) / nullif(r1.c, 0) END
        AS closing_rank_percent_change_from_round1,
    (coalesce(y0.a, 0) + coalesce(y1.a, 0))
        / nullif(CAST(y0.a IS NOT NULL AS INTEGER) + CAST(y1.a IS NOT NULL AS INTEGER), 0)
        AS mean_closing_rank_last_2yrs,
    CASE WHEN y0.year_rank = 1 THEN NULL
         WHEN y0.year_rank = 2 THEN y1.a
         ELSE CAST(0.6 AS DOUBLE) * y1.a + CAST(0.4 AS DOUBLE) * y2.a END AS weighted_moving_avg,
    o.college_name, o.academic_program_name
FROM obs o
LEFT JOIN yr y0 ON y0.college_id = o.college_id
    AND y0.academic_program_name_id = o.academic_program_name_id AND y0.year = o.year
LEFT JOIN ym y1 ON y1.college_id = o.college_id
    AND y1.academic_program_name_id = o.academic_program_name_id AND y1.year = o.year - 1
LEFT JOIN ym y2 ON y2.college_id = o.college_id
    AND y2.academic_program_name_id = o.academic_program_name_id AND y2.year = o.year - 2
LEFT JOIN final_r f ON f.college_id = o.college_id
    AND f.academic_program_name_id = o.academic_program_name_id AND f.year = o.year
LEFT JOIN {round_lookup} pr ON pr.college_id = o.college_id
    AND pr.academic_program_name_id = o.academic_program_name_id
    AND pr.year = o.year AND pr.round = o.round - 1
LEFT JOIN {round_lookup} r1 ON r1.college_id = o.college_id
    AND r1.academic_program_name_id = o.academic_program_name_id
    AND r1.year = o.year AND r1.round = 1
ORDER BY o.college_name NULLS FIRST, o.academic_program_name NULLS FIRST, o.year, o.round,
         o.opening_rank NULLS FIRST, o.closing_rank NULLS FIRST
