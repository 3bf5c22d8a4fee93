WITH RECURSIVE n AS (SELECT DISTINCT ON (trace_id, span_id) trace_id, span_id, parent_span_id FROM spans),
anchor AS (
  SELECT c.trace_id, c.span_id,
         CASE WHEN c.parent_span_id IS NULL OR c.parent_span_id = '' THEN 0 ELSE 1 END AS depth,
         CASE WHEN c.parent_span_id IS NULL OR c.parent_span_id = '' THEN c.span_id ELSE c.parent_span_id END AS root_id
  FROM n c LEFT JOIN n p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
  WHERE c.parent_span_id IS NULL OR c.parent_span_id = '' OR p.span_id IS NULL
),
walk AS (
  SELECT trace_id, span_id, depth, root_id FROM anchor
  UNION ALL
  SELECT c.trace_id, c.span_id, w.depth + 1, w.root_id
  FROM walk w JOIN n c ON c.trace_id = w.trace_id AND c.parent_span_id = w.span_id AND c.parent_span_id <> ''
)
SELECT n.trace_id, n.span_id, w.depth::INT AS depth, w.root_id
FROM n LEFT JOIN walk w ON w.trace_id = n.trace_id AND w.span_id = n.span_id
