-- Reference statement for DuckDB over the stored tables.
WITH t AS (
    SELECT college_id, academic_program_name_id, year, round, quota, gender, seat_type,
           max(closing_rank) AS closing_rank
    FROM rankings GROUP BY ALL
)
SELECT r.college_id, r.academic_program_name_id, r.year, r.round, r.quota, r.gender, r.seat_type,
       r.closing_rank, o.closing_rank AS open_closing_rank,
       r.closing_rank / nullif(o.closing_rank, 0) AS ratio
FROM t r JOIN t o ON o.college_id = r.college_id AND o.academic_program_name_id = r.academic_program_name_id
    AND o.year = r.year AND o.round = r.round AND o.quota = r.quota AND o.gender = r.gender
    AND o.seat_type = 'OPEN'
WHERE r.seat_type <> 'OPEN'
