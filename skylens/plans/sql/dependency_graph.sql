WITH d AS (SELECT DISTINCT ON (trace_id, span_id) * FROM spans WHERE service IS NOT NULL)
SELECT p.service AS caller, c.service AS callee,
       quantile_cont(c.duration_ns / 1e6, 0.5) AS p50_ms,
       quantile_cont(c.duration_ns / 1e6, 0.75) AS p75_ms,
       quantile_cont(c.duration_ns / 1e6, 0.9) AS p90_ms,
       quantile_cont(c.duration_ns / 1e6, 0.95) AS p95_ms,
       quantile_cont(c.duration_ns / 1e6, 0.99) AS p99_ms,
       count(*) AS calls,
       count(*) / 1209600.0 AS rate,
       count(*) FILTER (WHERE c.has_error) * 100.0 / count(*) AS error_pct
FROM d c JOIN d p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
WHERE p.service <> c.service
GROUP BY p.service, c.service
