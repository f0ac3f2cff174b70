-- Declared characteristics of stored entities.
SELECT e.id AS entity_id, e.name AS entity_name, ec.id AS characteristic_id, ec.name AS characteristic_name
FROM entity_characteristics ec JOIN entities e ON e.id = ec.entity_id
