-- Category > subcategory > entity > object paths, empty branches kept.
WITH o AS (SELECT DISTINCT id, entity_id FROM objects)
SELECT c.id AS category_id, s.id AS subcategory_id, e.id AS entity_id, o.id AS object_id
FROM categories c
LEFT JOIN subcategories s ON s.category_id = c.id
LEFT JOIN entities e ON e.subcategory_id = s.id
LEFT JOIN o ON o.entity_id = e.id
