-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history}),
f AS (
    SELECT college_name, academic_program_name, year, max(closing_rank) AS final_closing
    FROM hist WHERE is_final_round = 1
    GROUP BY college_name, academic_program_name, year
)
SELECT a.college_name, a.academic_program_name, a.year, a.final_closing,
       b.final_closing AS prev_final_closing, a.final_closing - b.final_closing AS change,
       (a.final_closing - b.final_closing) * CAST(100.0 AS DOUBLE) / nullif(b.final_closing, 0) AS pct_change
FROM f a
LEFT JOIN f b ON b.college_name IS NOT DISTINCT FROM a.college_name
    AND b.academic_program_name IS NOT DISTINCT FROM a.academic_program_name AND b.year = a.year - 1
