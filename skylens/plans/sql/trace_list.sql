WITH roots AS (
  SELECT *, row_number() OVER (PARTITION BY trace_id ORDER BY duration_ns DESC, span_id ASC) AS rn
  FROM spans WHERE parent_span_id IS NULL OR parent_span_id = ''
), chosen AS (
  SELECT * FROM roots WHERE rn = 1 AND kind = 2 AND has_error = false
  ORDER BY duration_ns DESC, trace_id ASC LIMIT 100
)
SELECT c.trace_id, c.span_id, c.service, c.name, c.duration_ns,
       (SELECT count(*) FROM spans s WHERE s.trace_id = c.trace_id) AS span_count
FROM chosen c
