WITH s AS (
  SELECT trace_id, span_id, any_value(parent_span_id) AS parent, any_value(service) AS service, any_value(name) AS name,
         any_value(ts_ns) AS a, any_value(ts_ns + duration_ns) AS b
  FROM spans GROUP BY 1, 2),
k AS (
  SELECT p.trace_id, p.span_id, greatest(c.a, p.a) AS a, least(c.b, p.b) AS b
  FROM s c JOIN s p ON c.trace_id = p.trace_id AND c.parent = p.span_id AND c.span_id <> p.span_id
  WHERE greatest(c.a, p.a) < least(c.b, p.b)),
-- A moment is covered once: each child adds what lies behind the latest end before it.
m AS (
  SELECT trace_id, span_id, greatest(0, b - greatest(a, coalesce(max(b) OVER w, a))) AS new
  FROM k WINDOW w AS (PARTITION BY trace_id, span_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
c AS (SELECT trace_id, span_id, sum(new) AS covered FROM m GROUP BY 1, 2)
SELECT service, name, count(*) AS spans, sum(b - a) / 1e6 AS total_ms, sum(b - a - coalesce(covered, 0)) / 1e6 AS self_ms,
       CASE WHEN sum(b - a) > 0 THEN sum(b - a - coalesce(covered, 0)) * 100.0 / sum(b - a) END AS self_pct
FROM s LEFT JOIN c USING (trace_id, span_id) GROUP BY service, name
