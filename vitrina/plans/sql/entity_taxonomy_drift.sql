-- Entities whose stored category/subcategory text differs from the linked names.
WITH t AS (SELECT s.id AS sid, s.name AS sname, c.name AS cname
           FROM subcategories s LEFT JOIN categories c ON c.id = s.category_id)
SELECT e.id AS entity_id, e.name AS entity_name, e.category AS stored_category,
       e.subcategory AS stored_subcategory, t.cname AS linked_category, t.sname AS linked_subcategory
FROM entities e LEFT JOIN t ON t.sid = e.subcategory_id
WHERE e.category IS DISTINCT FROM t.cname OR e.subcategory IS DISTINCT FROM t.sname
