-- Family name of every distinct name cell: one trailing 'тип N' removed.
SELECT DISTINCT c1 AS name,
       regexp_replace(c1, '[\s\x{85}\p{Z}]+тип[\s\x{85}\p{Z}]+[0-9]+\n?$', '') AS entity
FROM sheet_rows WHERE c1 IS NOT NULL
