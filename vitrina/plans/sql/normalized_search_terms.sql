-- Search text without surrounding whitespace, blank flag and contains-pattern.
WITH t AS (SELECT request_id,
                  regexp_replace(q, '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g') AS q_clean
           FROM search_requests)
SELECT request_id, q_clean, q_clean = '' AS is_blank,
       CASE WHEN q_clean = '' THEN NULL ELSE '%' || q_clean || '%' END AS pattern
FROM t
