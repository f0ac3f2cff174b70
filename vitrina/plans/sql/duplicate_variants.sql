-- Variants, stored or about to be loaded, whose names differ only in case or white space.
WITH r AS (SELECT DISTINCT * FROM sheet_rows),
b AS (SELECT * FROM r WHERE row_no <> 1
      AND coalesce(c0, c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14) IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY row_no) AS rn FROM b),
d AS (SELECT * FROM k WHERE rn > 4),
f AS (SELECT *, last_value(c1 IGNORE NULLS) OVER (PARTITION BY source ORDER BY row_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obj FROM d),
clean AS (
  SELECT source, row_no, regexp_replace(obj, '[\s\x{85}\p{Z}]+тип[\s\x{85}\p{Z}]+[0-9]+\n?$', '') AS entity,
         obj AS object, c5 AS characteristic,
         CASE WHEN c6 IS NOT NULL AND c7 IS NOT NULL THEN c6 || '...' || c7
              WHEN c6 IS NOT NULL THEN '≥' || c6 WHEN c7 IS NOT NULL THEN '≤' || c7
              ELSE coalesce(c8, c9) END AS value,
         CASE WHEN c10 = '-' THEN NULL ELSE c10 END AS unit, c4 AS data_type,
         c14 AS category, c11 AS subcategory, c1 AS name_cell
  FROM f),
names AS (SELECT * FROM clean WHERE name_cell IS NOT NULL AND entity <> ''),
stored AS (SELECT DISTINCT e.name AS entity, o.name FROM objects o JOIN entities e ON e.id = o.entity_id),
pairs AS (SELECT entity, name, true AS stored FROM stored
          UNION ALL (SELECT entity, object, false FROM names EXCEPT SELECT entity, name, false FROM stored)),
keyed AS (SELECT trim(lower(regexp_replace(name, '[\s\x0b\x{85}\p{Z}]+', ' ', 'g'))) AS name_key, * FROM pairs)
SELECT name_key, entity, name, stored, count(*) OVER (PARTITION BY name_key) AS group_size
FROM keyed QUALIFY group_size > 1
