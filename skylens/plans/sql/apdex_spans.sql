WITH d AS (SELECT DISTINCT ON (trace_id, span_id) * FROM spans),
ops AS (
  SELECT DISTINCT c.service, c.name
  FROM d c LEFT JOIN d p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
  WHERE c.parent_span_id IS NULL OR c.parent_span_id = '' OR p.span_id IS NULL
     OR p.service IS DISTINCT FROM c.service
), t AS (
  SELECT s.service,
         count(*) FILTER (WHERE s.status_code IS DISTINCT FROM 2 AND s.duration_ns / 1e6 <= 500) AS satisfied,
         count(*) FILTER (WHERE s.status_code IS DISTINCT FROM 2 AND s.duration_ns / 1e6 > 500 AND s.duration_ns / 1e6 <= 2000) AS tolerating,
         count(*) AS total
  FROM spans s JOIN ops o ON o.service = s.service AND o.name = s.name
  GROUP BY s.service
)
SELECT service, (satisfied + (satisfied + tolerating)) / 2.0 / total AS apdex, satisfied, tolerating, total FROM t
