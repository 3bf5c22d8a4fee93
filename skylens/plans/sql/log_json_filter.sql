WITH j AS (SELECT id, ts_ns, body FROM logs WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
t AS (
  SELECT id, ts_ns,
         CASE WHEN json_type(body, '$.latency_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(body, '$.latency_ms')::DOUBLE END AS latency_ms,
         CASE WHEN json_type(body, '$.status') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(body, '$.status')::DOUBLE END AS status,
         CASE WHEN json_type(body, '$.user.tags') = 'ARRAY' THEN json_array_length(body, '$.user.tags') END AS n_tags,
         CASE WHEN json_type(body, '$.user.tags') = 'ARRAY'
              THEN list_contains(json_extract_string(body, '$.user.tags[*]'), 'beta')
                   AND len(list_filter(json_extract(body, '$.user.tags[*]'), lambda x: json_type(x) = 'VARCHAR' AND x::VARCHAR = '"beta"')) > 0 END AS has_beta
  FROM j
)
SELECT id, ts_ns, latency_ms, status::BIGINT AS status, n_tags::INT AS n_tags FROM t
WHERE latency_ms > 500 AND has_beta AND status <> 200
