-- Entities of every stored subcategory, positioned by (name, id).
SELECT c.name AS category, s.name AS subcategory, e.id AS entity_id, e.name AS entity_name,
       (row_number() OVER (PARTITION BY s.id ORDER BY e.name, e.id))::INTEGER AS position
FROM subcategories s
LEFT JOIN categories c ON c.id = s.category_id
JOIN entities e ON e.subcategory_id = s.id
