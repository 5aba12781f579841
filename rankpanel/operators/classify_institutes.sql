-- Reference statement for DuckDB over the stored tables.
SELECT id, name,
       CASE WHEN name IS NULL THEN NULL
            WHEN contains(lower(name), 'national institute of technology') THEN 'NIT'
            WHEN contains(lower(name), 'indian institute of information technology') THEN 'IIIT'
            ELSE 'GFTI' END AS college_type
FROM colleges
