WITH RECURSIVE f AS (
  SELECT trace_id, span_id, any_value(parent_span_id) AS parent, any_value(service) AS service, any_value(name) AS name
  FROM spans GROUP BY 1, 2 HAVING any_value(has_error)),
o AS (
  SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM f c WHERE c.trace_id = f.trace_id AND c.parent = f.span_id AND c.span_id <> f.span_id)),
up AS (
  SELECT trace_id, span_id AS origin, span_id, parent, [span_id] AS way FROM o
  UNION ALL
  SELECT up.trace_id, origin, f.span_id, f.parent, list_append(way, f.span_id)
  FROM up JOIN f ON f.trace_id = up.trace_id AND f.span_id = up.parent AND NOT list_contains(way, f.span_id)),
top AS (SELECT trace_id, origin, arg_max(span_id, len(way)) AS span_id FROM up GROUP BY 1, 2)
SELECT o.service AS origin_service, o.name AS origin_name, f.service AS surface_service, f.name AS surface_name,
       count(*) AS failures, count(DISTINCT o.trace_id) AS traces
FROM top JOIN o ON o.trace_id = top.trace_id AND o.span_id = top.origin JOIN f ON f.trace_id = top.trace_id AND f.span_id = top.span_id
GROUP BY ALL
