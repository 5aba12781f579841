-- Reference statement for DuckDB over the stored tables.
SELECT c.id, c.name FROM colleges c WHERE c.name IS NOT NULL AND NOT contains(translate(c.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'indian institute of technology')
