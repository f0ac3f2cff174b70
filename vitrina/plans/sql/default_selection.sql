-- First non-empty category; independently, the subcategory of the first row with one.
WITH o AS (SELECT DISTINCT id, entity_id FROM objects),
sc AS (
  SELECT c.name AS category, s.name AS subcategory
  FROM categories c LEFT JOIN subcategories s ON s.category_id = c.id)
SELECT (SELECT min(category) FROM sc WHERE category <> '') AS category,
       (SELECT subcategory FROM sc WHERE subcategory IS NOT NULL AND subcategory <> ''
        ORDER BY category, subcategory LIMIT 1) AS subcategory
