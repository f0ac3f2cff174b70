-- Per category, the sum of its named subcategories' distinct object counts.
WITH o AS (SELECT DISTINCT id, entity_id FROM objects),
sc AS (
  SELECT c.id AS cid, c.name AS category, s.name AS subcategory, count(DISTINCT o.id) AS n
  FROM categories c
  LEFT JOIN subcategories s ON s.category_id = c.id
  LEFT JOIN entities e ON e.subcategory_id = s.id
  LEFT JOIN o ON o.entity_id = e.id
  GROUP BY c.id, c.name, s.id, s.name)
SELECT category,
       sum(CASE WHEN subcategory IS NOT NULL AND subcategory <> '' THEN n ELSE 0 END)::BIGINT AS total
FROM sc GROUP BY cid, category
