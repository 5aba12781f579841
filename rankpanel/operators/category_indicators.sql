-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history})
SELECT 'college_name' AS "column", value,
       CAST(row_number() OVER (ORDER BY value NULLS LAST) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT college_name AS value FROM hist)
UNION ALL
SELECT 'academic_program_name', value, CAST(row_number() OVER (ORDER BY value NULLS LAST) - 1 AS INTEGER)
FROM (SELECT DISTINCT academic_program_name AS value FROM hist)
