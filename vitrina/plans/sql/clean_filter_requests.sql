-- Filter pairs with trimmed values; empty selections dropped.
WITH p AS (SELECT request_id, unnest(filters) AS f FROM filter_requests),
t AS (SELECT request_id, f.name AS name,
             regexp_replace(f.value, '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g') AS value FROM p)
SELECT request_id, name, value FROM t WHERE value IS NOT NULL AND value <> ''
