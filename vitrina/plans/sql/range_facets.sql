-- Numbers in each characteristic's values, and the variants whose value suits each.
WITH o AS (SELECT DISTINCT objects.id, entity_id FROM objects JOIN entities e ON e.id = entity_id),
v AS (SELECT object_id, characteristic_id, value FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id, characteristic_id ORDER BY id DESC) AS rn
        FROM object_values) WHERE rn = 1),
x AS (SELECT o.entity_id, v.characteristic_id, ec.name, ec.unit, v.object_id, v.value,
             regexp_extract(v.value, '^(≥|≤|)(-?[0-9]{1,12}(?:\.[0-9]{1,6})?)(?:\.\.\.(-?[0-9]{1,12}(?:\.[0-9]{1,6})?))?$', ['sign', 'a', 'b']) AS p
      FROM v JOIN o ON o.id = v.object_id
      JOIN entity_characteristics ec ON ec.id = v.characteristic_id AND ec.entity_id = o.entity_id),
r AS (SELECT * EXCLUDE (value, p), CASE WHEN p.sign <> '≤' THEN CAST(p.a AS DECIMAL(18,6)) END AS low,
             CASE WHEN p.b <> '' THEN CAST(p.b AS DECIMAL(18,6)) WHEN p.sign <> '≥' THEN CAST(p.a AS DECIMAL(18,6)) END AS high
      FROM x WHERE p.a <> '' AND (p.sign = '' OR p.b = '')),
k AS (SELECT * FROM r WHERE low IS NULL OR high IS NULL OR low <= high),
s AS (SELECT characteristic_id, low AS stop FROM k WHERE low IS NOT NULL
      UNION SELECT characteristic_id, high FROM k WHERE high IS NOT NULL)
SELECT k.entity_id, k.characteristic_id, k.name, k.unit, s.stop, count(DISTINCT k.object_id) AS variants
FROM s JOIN k ON k.characteristic_id = s.characteristic_id
  AND (k.low IS NULL OR k.low <= s.stop) AND (k.high IS NULL OR s.stop <= k.high)
GROUP BY ALL
