WITH d AS (SELECT DISTINCT ON (trace_id, span_id) * FROM spans)
SELECT c.service, c.name, max(c.ts_ns) AS last_seen_ns
FROM d c LEFT JOIN d p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
WHERE c.parent_span_id IS NULL OR c.parent_span_id = '' OR p.span_id IS NULL
   OR p.service IS DISTINCT FROM c.service
GROUP BY c.service, c.name
