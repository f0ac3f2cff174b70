-- Stored objects named by valid cart requests (numeric or digit-string object ids).
WITH ev AS (SELECT DISTINCT event_id, op, body FROM cart_events),
j AS (SELECT op, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS j FROM ev),
f AS (SELECT op, j, json_type(j, '$.object_id') AS ot, json_extract_string(j, '$.object_id') AS os,
             json_type(j, '$.quantity') AS qt, json_extract_string(j, '$.quantity') AS qs FROM j),
g AS (SELECT op,
        CASE WHEN ot IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(os AS BIGINT)
             WHEN ot = 'VARCHAR' AND regexp_full_match(os, '-?[0-9]+') THEN TRY_CAST(os AS BIGINT) END AS oid,
        CASE WHEN j IS NOT NULL AND qt IS NULL THEN 1
             WHEN qt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(qs AS BIGINT)
             WHEN qt = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(qs AS DOUBLE)) AS BIGINT)
             WHEN qt = 'VARCHAR' AND regexp_full_match(regexp_replace(qs, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
               THEN TRY_CAST(regexp_replace(qs, '^\s+|\s+$', '', 'g') AS BIGINT) END AS qty
      FROM f),
ids AS (SELECT DISTINCT oid FROM g
        WHERE oid IS NOT NULL AND (op = 'remove' OR (op IN ('add', 'set') AND qty IS NOT NULL)))
SELECT DISTINCT o.id, o.entity_id, o.name FROM objects o JOIN ids ON ids.oid = o.id
