-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history})
SELECT CASE WHEN contains(lower(college_name), 'national institute of technology') THEN 'NIT'
            WHEN contains(lower(college_name), 'indian institute of information technology') THEN 'IIIT'
            ELSE 'GFTI' END AS college_type, year,
       count(DISTINCT row(college_name, academic_program_name)) AS entities, count(*) AS observations,
       avg(closing_rank) AS avg_closing
FROM hist GROUP BY 1, 2
