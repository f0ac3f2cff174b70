-- Value pairs held by more than one distinct row, with the standing (largest id) value.
WITH v AS (SELECT DISTINCT id, object_id, characteristic_id, value FROM object_values),
r AS (SELECT *, row_number() OVER (PARTITION BY object_id, characteristic_id ORDER BY id DESC) AS rn FROM v)
SELECT object_id, characteristic_id, count(*)::BIGINT AS value_rows,
       count(DISTINCT coalesce(value, chr(0)))::BIGINT AS distinct_values,
       max(CASE WHEN rn = 1 THEN value END) AS standing_value
FROM r GROUP BY object_id, characteristic_id HAVING count(*) > 1
