-- Logged pairs, pairs left after trimming, and matches per filter request.
WITH pairs AS (SELECT DISTINCT request_id, entity, f.name AS name, f.value AS value
               FROM (SELECT request_id, entity, unnest(filters) AS f FROM filter_requests WHERE entity <> '')),
n AS (SELECT request_id, count(*) AS k FROM pairs GROUP BY request_id),
facts AS (SELECT DISTINCT e.name AS entity, ec.name AS name, ov.value, o.id AS object_id
          FROM object_values ov JOIN objects o ON o.id = ov.object_id
          JOIN entities e ON e.id = o.entity_id
          JOIN entity_characteristics ec ON ec.id = ov.characteristic_id),
hits AS (SELECT DISTINCT p.request_id, p.name, p.value, f.object_id
         FROM pairs p JOIN facts f ON f.entity = p.entity AND f.name = p.name AND f.value = p.value),
answers AS (SELECT h.request_id, h.object_id FROM hits h JOIN n USING (request_id)
            GROUP BY h.request_id, h.object_id, n.k HAVING count(*) = n.k),
clean AS (SELECT request_id, count(*) AS c FROM (
  SELECT request_id, regexp_replace(f.value, '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g') AS v
  FROM (SELECT request_id, unnest(filters) AS f FROM filter_requests)) WHERE v IS NOT NULL AND v <> '' GROUP BY 1),
m AS (SELECT request_id, count(*) AS c FROM answers GROUP BY 1)
SELECT r.request_id, coalesce(len(r.filters), 0)::INTEGER AS pair_count,
       coalesce(clean.c, 0)::INTEGER AS clean_pair_count, coalesce(m.c, 0)::BIGINT AS match_count
FROM filter_requests r LEFT JOIN clean USING (request_id) LEFT JOIN m USING (request_id)
