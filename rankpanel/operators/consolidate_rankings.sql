-- The fact table with spellings united and corrections applied: each row looks up
-- the smallest id whose name has its normal form, then the last row of an observation wins.
WITH forms AS (
    SELECT 'c' AS kind, id, name, trim(regexp_replace(lower(name), '[\s\x{00A0}]+', ' ', 'g')) AS form FROM colleges
    UNION ALL
    SELECT 'p', id, name, trim(regexp_replace(lower(name), '[\s\x{00A0}]+', ' ', 'g')) FROM academic_programs
),
united AS (
    SELECT a.kind, a.id, coalesce(min(b.id), a.id) AS to_id
    FROM forms a LEFT JOIN forms b ON a.kind = b.kind AND a.form = b.form GROUP BY a.kind, a.id
),
named AS (
    SELECT u.kind, u.id, u.to_id, f.name FROM united u JOIN forms f ON f.kind = u.kind AND f.id = u.to_id
),
rows AS (
    SELECT r.* REPLACE (upper(quota) AS quota, coalesce(c.to_id, college_id) AS college_id,
                        coalesce(p.to_id, academic_program_name_id) AS academic_program_name_id),
           c.name AS college_name, p.name AS academic_program_name
    FROM rankings r
    LEFT JOIN named c ON c.kind = 'c' AND c.id = r.college_id
    LEFT JOIN named p ON p.kind = 'p' AND p.id = r.academic_program_name_id
),
numbered AS (
    SELECT *, row_number() OVER w AS back, count(*) OVER (PARTITION BY year, round, college_id,
               academic_program_name_id, quota, seat_type, gender) AS merged_rows
    FROM rows
    WINDOW w AS (PARTITION BY year, round, college_id, academic_program_name_id, quota, seat_type, gender ORDER BY id DESC)
)
SELECT year, round, college_id, college_name, academic_program_name_id, academic_program_name, quota, seat_type, gender,
       opening_rank, closing_rank, id AS last_id, merged_rows
FROM numbered WHERE back = 1
