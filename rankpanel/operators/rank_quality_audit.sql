-- Reference statement for DuckDB over the stored tables.
SELECT year, count(*) AS rows,
       count(*) FILTER (WHERE opening_rank IS NULL) AS null_opening,
       count(*) FILTER (WHERE closing_rank IS NULL) AS null_closing,
       count(*) FILTER (WHERE opening_rank = -1) AS sentinel_opening,
       count(*) FILTER (WHERE opening_rank > closing_rank) AS inverted,
       count(*) FILTER (WHERE opening_rank <> floor(opening_rank) OR closing_rank <> floor(closing_rank)) AS fractional
FROM rankings GROUP BY year
