-- Distinct objects per stored (category, subcategory); childless category -> NULL subcategory, 0.
WITH o AS (SELECT DISTINCT id, entity_id FROM objects)
SELECT c.name AS category, s.name AS subcategory, count(DISTINCT o.id)::BIGINT AS object_count
FROM categories c
LEFT JOIN subcategories s ON s.category_id = c.id
LEFT JOIN entities e ON e.subcategory_id = s.id
LEFT JOIN o ON o.entity_id = e.id
GROUP BY c.id, c.name, s.id, s.name
