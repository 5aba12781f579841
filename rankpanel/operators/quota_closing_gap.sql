-- Reference statement for DuckDB over the stored tables.
WITH h AS (
    SELECT college_id, academic_program_name_id, year, round, seat_type, gender, max(closing_rank) AS c
    FROM rankings WHERE quota = 'HS' GROUP BY ALL
), o AS (
    SELECT college_id, academic_program_name_id, year, round, seat_type, gender, max(closing_rank) AS c
    FROM rankings WHERE quota = 'OS' GROUP BY ALL
)
SELECT h.college_id, h.academic_program_name_id, h.year, h.round, h.seat_type, h.gender,
       h.c AS home_closing_rank, o.c AS other_closing_rank, h.c - o.c AS gap,
       h.c / nullif(o.c, 0) AS ratio
FROM h JOIN o USING (college_id, academic_program_name_id, year, round, seat_type, gender)
