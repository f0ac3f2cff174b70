-- Per distinct cleaned query: requests, matched variants and families.
WITH terms AS (SELECT request_id, regexp_replace(q, '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g') AS q_clean FROM search_requests),
names AS (SELECT DISTINCT o.id AS object_id, o.name AS oname, e.id AS entity_id, e.name AS ename
          FROM objects o JOIN entities e ON e.id = o.entity_id),
found AS (SELECT DISTINCT t.request_id, t.q_clean, n.object_id, n.entity_id
          FROM terms t, names n
          WHERE t.q_clean <> ''
            AND (n.oname ILIKE '%' || t.q_clean || '%' ESCAPE '\' OR n.ename ILIKE '%' || t.q_clean || '%' ESCAPE '\')),
asked AS (SELECT q_clean, count(*) AS n FROM terms GROUP BY q_clean),
per_q AS (SELECT q_clean, count(DISTINCT object_id) AS o, count(DISTINCT entity_id) AS e FROM found GROUP BY q_clean)
SELECT a.q_clean, a.n::BIGINT AS request_count, coalesce(p.o, 0)::BIGINT AS matched_objects,
       coalesce(p.e, 0)::BIGINT AS matched_entities FROM asked a LEFT JOIN per_q p USING (q_clean)
