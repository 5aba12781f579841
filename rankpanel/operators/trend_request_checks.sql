-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history})
, programs AS (
    SELECT academic_program_name,
           CAST(row_number() OVER (ORDER BY min(college_name) NULLS FIRST,
                                   academic_program_name NULLS FIRST) AS INTEGER) AS program_number
    FROM hist GROUP BY academic_program_name
)
SELECT t.request_id, r.reason IS NULL AS valid, r.reason
FROM trend_requests t, LATERAL (SELECT CASE
    WHEN t.college_type IS NOT NULL AND t.college_type NOT IN ('NIT', 'IIIT', 'GFTI') THEN 'bad_college_type'
    WHEN t.college_type IS NULL OR t.college_type = '' OR t.branch_number IS NULL OR t.branch_number = 0
         OR t.rank_number IS NULL OR t.rank_number = 0 THEN 'missing_argument'
    WHEN t.branch_number < 1 OR t.branch_number > (SELECT count(*) FROM programs) THEN 'bad_branch_number'
    END AS reason) r
