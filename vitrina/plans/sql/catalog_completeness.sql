-- Declared characteristics, objects, filled pairs and fill ratio per entity.
WITH o AS (SELECT DISTINCT id, entity_id FROM objects),
v AS (SELECT object_id, characteristic_id, value FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id, characteristic_id ORDER BY id DESC) AS rn
        FROM object_values) WHERE rn = 1),
d AS (SELECT entity_id, count(*) AS n FROM entity_characteristics GROUP BY entity_id),
ob AS (SELECT entity_id, count(*) AS n FROM o GROUP BY entity_id),
f AS (SELECT o.entity_id, count(*) AS n FROM v JOIN o ON o.id = v.object_id
      JOIN entity_characteristics ec ON ec.id = v.characteristic_id AND ec.entity_id = o.entity_id
      WHERE v.value IS NOT NULL AND v.value <> '' GROUP BY o.entity_id)
SELECT e.id AS entity_id, coalesce(d.n, 0)::BIGINT AS declared, coalesce(ob.n, 0)::BIGINT AS objects,
       coalesce(f.n, 0)::BIGINT AS filled,
       CASE WHEN coalesce(ob.n, 0) * coalesce(d.n, 0) > 0
            THEN coalesce(f.n, 0)::DOUBLE / (ob.n * d.n) END AS fill_ratio
FROM entities e
LEFT JOIN d ON d.entity_id = e.id LEFT JOIN ob ON ob.entity_id = e.id LEFT JOIN f ON f.entity_id = e.id
