-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history})
, programs AS (
    SELECT academic_program_name,
           CAST(row_number() OVER (ORDER BY min(college_name) NULLS FIRST,
                                   academic_program_name NULLS FIRST) AS INTEGER) AS program_number
    FROM hist GROUP BY academic_program_name
), pts AS (
    SELECT h.* FROM hist h JOIN programs p ON h.academic_program_name = p.academic_program_name
    WHERE p.program_number = 1 AND h.is_final_round = 1
      AND contains(lower(h.college_name), 'national institute of technology')
), near AS (
    SELECT college_name, year, closing_rank, row_number() OVER (PARTITION BY college_name
        ORDER BY abs(closing_rank - 25000), year, round, opening_rank NULLS FIRST, closing_rank NULLS FIRST) AS k
    FROM pts WHERE closing_rank IS NOT NULL
), last AS (
    SELECT college_name, year, closing_rank, row_number() OVER (PARTITION BY college_name
        ORDER BY year DESC, round DESC, opening_rank DESC NULLS LAST, closing_rank DESC NULLS LAST) AS k
    FROM pts
), low AS (SELECT min(closing_rank) AS m FROM pts)
SELECT p.college_name, any_value(p.academic_program_name) AS academic_program_name,
       list({'year': p.year, 'closing_rank': p.closing_rank} ORDER BY p.year, p.round, p.opening_rank NULLS FIRST, p.closing_rank NULLS FIRST) AS points,
       any_value(n.year) AS closest_year, any_value(n.closing_rank) AS closest_closing_rank,
       any_value(l.year) AS last_year, any_value(l.closing_rank) AS last_closing_rank,
       any_value(low.m) - 5000.0 AS band_low, CAST(40000 AS DOUBLE) AS band_high
FROM pts p
LEFT JOIN near n ON n.college_name = p.college_name AND n.k = 1
LEFT JOIN last l ON l.college_name = p.college_name AND l.k = 1
CROSS JOIN low
GROUP BY p.college_name
