-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history})
, programs AS (
    SELECT academic_program_name,
           CAST(row_number() OVER (ORDER BY min(college_name) NULLS FIRST,
                                   academic_program_name NULLS FIRST) AS INTEGER) AS program_number
    FROM hist GROUP BY academic_program_name
)
SELECT program_number, academic_program_name FROM programs
