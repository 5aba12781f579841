-- Reference statement for DuckDB over the stored tables.
WITH yrs AS (
    SELECT DISTINCT college_id, academic_program_name_id, year FROM rankings WHERE gender = 'Gender-Neutral' AND seat_type = 'OPEN' AND quota IN ('AI', 'OS')
),
span AS (
    SELECT college_id, academic_program_name_id, min(year) AS lo, max(year) AS hi FROM yrs
    GROUP BY college_id, academic_program_name_id
)
SELECT s.college_id, s.academic_program_name_id, CAST(g.y AS INTEGER) AS missing_year
FROM span s, range(s.lo + 1, s.hi) AS g(y)
WHERE NOT EXISTS (SELECT 1 FROM yrs WHERE yrs.college_id = s.college_id
                  AND yrs.academic_program_name_id = s.academic_program_name_id AND yrs.year = g.y)
