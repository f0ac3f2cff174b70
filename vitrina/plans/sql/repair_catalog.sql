-- Which row stands for each stored id once every table keeps its keys and references, parents first.
WITH cat AS (SELECT id, max(id) OVER (PARTITION BY name) AS st FROM (SELECT DISTINCT * FROM categories)),
sub0 AS (SELECT s.id, s.name, p.st AS parent FROM (SELECT DISTINCT * FROM subcategories) s LEFT JOIN cat p ON s.category_id = p.id),
sub AS (SELECT id, CASE WHEN parent IS NOT NULL THEN max(id) OVER (PARTITION BY parent, name) END AS st FROM sub0),
ent AS (SELECT id, max(id) OVER (PARTITION BY name) AS st FROM (SELECT DISTINCT id, name FROM entities)),
chr0 AS (SELECT c.id, c.name, p.st AS parent FROM (SELECT DISTINCT * FROM entity_characteristics) c LEFT JOIN ent p ON c.entity_id = p.id),
chr AS (SELECT id, CASE WHEN parent IS NOT NULL THEN max(id) OVER (PARTITION BY parent, name) END AS st FROM chr0),
obj0 AS (SELECT o.id, o.name, p.st AS parent FROM (SELECT DISTINCT * FROM objects) o LEFT JOIN ent p ON o.entity_id = p.id),
obj AS (SELECT id, CASE WHEN parent IS NOT NULL THEN max(id) OVER (PARTITION BY parent, name) END AS st FROM obj0),
val0 AS (SELECT v.id, o.st AS o, c.st AS c FROM (SELECT DISTINCT * FROM object_values) v
         LEFT JOIN obj o ON v.object_id = o.id LEFT JOIN chr c ON v.characteristic_id = c.id),
val AS (SELECT id, CASE WHEN o IS NOT NULL AND c IS NOT NULL THEN max(id) OVER (PARTITION BY o, c) END AS st FROM val0)
SELECT 'categories' AS table_name, id, st AS standing_id FROM cat
UNION ALL SELECT 'subcategories', id, st FROM sub
UNION ALL SELECT 'entities', id, st FROM ent
UNION ALL SELECT 'entity_characteristics', id, st FROM chr
UNION ALL SELECT 'objects', id, st FROM obj
UNION ALL SELECT 'object_values', id, st FROM val
