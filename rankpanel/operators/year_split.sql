-- Reference statement for DuckDB over the stored tables, over the history (inlined as hist).
WITH hist AS ({history})
SELECT year, CASE WHEN year IN (2020, 2021, 2022, 2023) THEN 'train'
                        WHEN year = 2024 THEN 'test' END AS split,
       count(*) AS rows, count(closing_rank) AS labelled
FROM hist GROUP BY year
