-- Reference statement for DuckDB over the stored tables.
SELECT * FROM rankings WHERE gender = 'Gender-Neutral' AND seat_type = 'OPEN' AND quota IN ('AI', 'OS')
