WITH d AS (SELECT DISTINCT ON (trace_id, span_id) * FROM spans),
ops AS (
  SELECT DISTINCT c.service, c.name
  FROM d c LEFT JOIN d p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
  WHERE c.parent_span_id IS NULL OR c.parent_span_id = '' OR p.span_id IS NULL
     OR p.service IS DISTINCT FROM c.service
)
SELECT s.service,
       quantile_cont(s.duration_ns / 1e6, 0.99) AS p99_ms,
       avg(s.duration_ns / 1e6) AS avg_ms,
       count(*) AS calls,
       count(*) / 1209600.0 AS calls_per_s,
       count(*) FILTER (WHERE s.status_code = 2) AS errors,
       count(*) FILTER (WHERE s.status_code = 2) * 100.0 / count(*) AS error_pct
FROM spans s JOIN ops o ON o.service = s.service AND o.name = s.name
GROUP BY s.service
