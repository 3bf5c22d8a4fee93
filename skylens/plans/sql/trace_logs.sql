WITH b AS (SELECT trace_id, min(ts_ns) AS lo, max(ts_ns + duration_ns) AS hi FROM spans GROUP BY trace_id)
SELECT l.trace_id, l.id, l.ts_ns, l.severity_text
FROM logs l JOIN b ON b.trace_id = l.trace_id
WHERE l.trace_id <> '' AND l.ts_ns BETWEEN b.lo AND b.hi
