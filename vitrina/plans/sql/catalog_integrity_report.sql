-- Violations per integrity rule of every catalog table, zeros included.
WITH
idu AS (
  SELECT 'categories' AS t, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS v FROM (SELECT count(*) n FROM categories GROUP BY id)
  UNION ALL SELECT 'subcategories', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) n FROM subcategories GROUP BY id)
  UNION ALL SELECT 'entities', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) n FROM entities GROUP BY id)
  UNION ALL SELECT 'entity_characteristics', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) n FROM entity_characteristics GROUP BY id)
  UNION ALL SELECT 'objects', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) n FROM objects GROUP BY id)
  UNION ALL SELECT 'object_values', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) n FROM object_values GROUP BY id)),
keyu AS (
  SELECT 'categories' AS t, coalesce(sum(n) FILTER (WHERE k > 1), 0) AS v FROM (SELECT count(*) n, count(DISTINCT id) k FROM categories GROUP BY name)
  UNION ALL SELECT 'subcategories', coalesce(sum(n) FILTER (WHERE k > 1), 0) FROM (SELECT count(*) n, count(DISTINCT id) k FROM subcategories GROUP BY category_id, name)
  UNION ALL SELECT 'entities', coalesce(sum(n) FILTER (WHERE k > 1), 0) FROM (SELECT count(*) n, count(DISTINCT id) k FROM entities GROUP BY name)
  UNION ALL SELECT 'entity_characteristics', coalesce(sum(n) FILTER (WHERE k > 1), 0) FROM (SELECT count(*) n, count(DISTINCT id) k FROM entity_characteristics GROUP BY entity_id, name)
  UNION ALL SELECT 'objects', coalesce(sum(n) FILTER (WHERE k > 1), 0) FROM (SELECT count(*) n, count(DISTINCT id) k FROM objects GROUP BY entity_id, name)
  UNION ALL SELECT 'object_values', coalesce(sum(n) FILTER (WHERE k > 1), 0) FROM (SELECT count(*) n, count(DISTINCT id) k FROM object_values GROUP BY object_id, characteristic_id)),
nn AS (
  SELECT 'categories' AS t, count(*) FILTER (WHERE id IS NULL OR name IS NULL) AS v FROM categories
  UNION ALL SELECT 'subcategories', count(*) FILTER (WHERE id IS NULL OR category_id IS NULL OR name IS NULL) FROM subcategories
  UNION ALL SELECT 'entities', count(*) FILTER (WHERE id IS NULL OR name IS NULL) FROM entities
  UNION ALL SELECT 'entity_characteristics', count(*) FILTER (WHERE id IS NULL OR entity_id IS NULL OR name IS NULL) FROM entity_characteristics
  UNION ALL SELECT 'objects', count(*) FILTER (WHERE id IS NULL OR entity_id IS NULL OR name IS NULL) FROM objects
  UNION ALL SELECT 'object_values', count(*) FILTER (WHERE id IS NULL OR object_id IS NULL OR characteristic_id IS NULL) FROM object_values),
fk AS (
  SELECT 'subcategories' AS t, 'fk_category' AS r, count(*) AS v FROM subcategories x WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories WHERE id IS NOT NULL)
  UNION ALL SELECT 'entities', 'fk_subcategory', count(*) FROM entities x WHERE subcategory_id IS NOT NULL AND subcategory_id NOT IN (SELECT id FROM subcategories WHERE id IS NOT NULL)
  UNION ALL SELECT 'entity_characteristics', 'fk_entity', count(*) FROM entity_characteristics WHERE entity_id IS NOT NULL AND entity_id NOT IN (SELECT id FROM entities WHERE id IS NOT NULL)
  UNION ALL SELECT 'objects', 'fk_entity', count(*) FROM objects WHERE entity_id IS NOT NULL AND entity_id NOT IN (SELECT id FROM entities WHERE id IS NOT NULL)
  UNION ALL SELECT 'object_values', 'fk_object', count(*) FROM object_values WHERE object_id IS NOT NULL AND object_id NOT IN (SELECT id FROM objects WHERE id IS NOT NULL)
  UNION ALL SELECT 'object_values', 'fk_characteristic', count(*) FROM object_values WHERE characteristic_id IS NOT NULL AND characteristic_id NOT IN (SELECT id FROM entity_characteristics WHERE id IS NOT NULL)),
len AS (
  SELECT 'entities' AS t, 'length' AS r, count(*) FILTER (WHERE length(name) > 255) AS v FROM entities
  UNION ALL SELECT 'entity_characteristics', 'length', count(*) FILTER (WHERE length(data_type) > 50 OR length(unit) > 50) FROM entity_characteristics)
SELECT t AS table_name, 'id_unique' AS rule, v::BIGINT AS violations FROM idu
UNION ALL SELECT t, 'key_unique', v::BIGINT FROM keyu
UNION ALL SELECT t, 'not_null', v::BIGINT FROM nn
UNION ALL SELECT t, r, v::BIGINT FROM fk
UNION ALL SELECT t, r, v::BIGINT FROM len
