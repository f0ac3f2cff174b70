-- Shown values of declared characteristics, rendered with their unit.
WITH o AS (SELECT DISTINCT id, entity_id FROM objects),
v AS (SELECT object_id, characteristic_id, value FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id, characteristic_id ORDER BY id DESC) AS rn
        FROM object_values) WHERE rn = 1)
SELECT v.object_id, v.characteristic_id,
       CASE WHEN ec.unit IS NULL OR ec.unit = '' THEN v.value ELSE v.value || ' ' || ec.unit END AS display,
       starts_with(v.value, 'http') AS is_link
FROM v
JOIN o ON o.id = v.object_id
JOIN entities e ON e.id = o.entity_id
JOIN entity_characteristics ec ON ec.id = v.characteristic_id
WHERE v.value IS NOT NULL AND v.value <> ''
