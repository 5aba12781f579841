-- Reference statement for DuckDB over the stored tables: acceptance and period of each snapshot path.
SELECT path, accepted,
       CASE WHEN accepted THEN CAST(regexp_extract(path, '(^|/)([0-9]{4})/[Rr][Oo][Uu][Nn][Dd]([0-9]+)[^/]*\.psv$', 2) AS INTEGER) END AS year,
       CASE WHEN accepted THEN CAST(regexp_extract(path, '(^|/)([0-9]{4})/[Rr][Oo][Uu][Nn][Dd]([0-9]+)[^/]*\.psv$', 3) AS INTEGER) END AS round
FROM (SELECT DISTINCT path, regexp_matches(path, '(^|/)[0-9]{4}/[Rr][Oo][Uu][Nn][Dd][0-9]+[^/]*\.psv$') AS accepted
      FROM snapshot_lines)
