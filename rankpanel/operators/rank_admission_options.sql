-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history}),
r AS (
    SELECT *, row_number() OVER (PARTITION BY college_name, academic_program_name
        ORDER BY year DESC, round DESC, opening_rank DESC NULLS LAST, closing_rank DESC) AS k
    FROM hist WHERE is_final_round = 1 AND closing_rank IS NOT NULL
)
SELECT CASE WHEN contains(lower(college_name), 'national institute of technology') THEN 'NIT'
            WHEN contains(lower(college_name), 'indian institute of information technology') THEN 'IIIT'
            ELSE 'GFTI' END AS college_type,
       college_name, academic_program_name, year AS last_year, closing_rank AS last_closing_rank,
       closing_rank - 25000.0 AS margin
FROM r WHERE k = 1 AND closing_rank >= 25000
