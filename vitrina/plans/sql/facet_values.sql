-- Distinct values per entity and characteristic declared for that entity.
WITH o AS (SELECT DISTINCT id, entity_id FROM objects),
v AS (SELECT object_id, characteristic_id, value FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id, characteristic_id ORDER BY id DESC) AS rn
        FROM object_values) WHERE rn = 1)
SELECT DISTINCT o.entity_id, v.characteristic_id, v.value
FROM v JOIN o ON o.id = v.object_id
JOIN entity_characteristics ec ON ec.id = v.characteristic_id AND ec.entity_id = o.entity_id
