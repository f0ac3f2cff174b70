-- Flat view rooted at entities; the largest value id stands per (object, characteristic).
WITH o AS (SELECT DISTINCT id, entity_id, name FROM objects),
v AS (SELECT object_id, characteristic_id, value FROM (
        SELECT *, row_number() OVER (PARTITION BY object_id, characteristic_id ORDER BY id DESC) AS rn
        FROM object_values) WHERE rn = 1),
t AS (SELECT s.id AS sid, s.name AS sname, c.name AS cname
      FROM subcategories s LEFT JOIN categories c ON c.id = s.category_id)
SELECT e.id AS entity_id, e.name AS entity_name, t.cname AS category, t.sname AS subcategory,
       o.id AS object_id, o.name AS object_name, v.characteristic_id,
       ec.name AS characteristic_name, ec.data_type, ec.unit, v.value
FROM entities e
LEFT JOIN t ON t.sid = e.subcategory_id
LEFT JOIN o ON o.entity_id = e.id
LEFT JOIN v ON v.object_id = o.id
LEFT JOIN entity_characteristics ec ON ec.id = v.characteristic_id
