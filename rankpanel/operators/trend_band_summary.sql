-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history})
SELECT CASE WHEN contains(lower(college_name), 'national institute of technology') THEN 'NIT'
            WHEN contains(lower(college_name), 'indian institute of information technology') THEN 'IIIT'
            ELSE 'GFTI' END AS college_type, academic_program_name,
       count(DISTINCT college_name) AS series, list_sort(list(DISTINCT year)) AS years,
       min(closing_rank) AS min_closing, min(closing_rank) - 5000.0 AS band_low,
       CAST(25000 + 15000 AS DOUBLE) AS band_high
FROM hist WHERE is_final_round = 1
GROUP BY 1, 2
