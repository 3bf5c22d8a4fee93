WITH s AS (
  SELECT any_value(service) AS service, any_value(has_error) AS bad, any_value(attrs_string) AS a, any_value(attrs_bool) AS b, any_value(resource) AS r
  FROM spans GROUP BY trace_id, span_id),
t AS (SELECT service, count(*) FILTER (bad) AS bad, count(*) FILTER (NOT bad) AS good FROM s GROUP BY 1),
e AS (
  SELECT service, bad, 'tag' AS scope, unnest(list_distinct(list_concat(map_entries(a), list_transform(map_entries(b), lambda x: {'key': x.key, 'value': CAST(x.value AS VARCHAR)})))) AS e FROM s
  UNION ALL SELECT service, bad, 'resource', unnest(map_entries(r)) FROM s),
c AS (SELECT service, scope, e.key AS key, e.value AS value, count(*) FILTER (bad) AS failed, count(*) FILTER (NOT bad) AS succeeded FROM e GROUP BY ALL)
SELECT c.*, failed * 100 / t.bad AS failed_pct, coalesce(succeeded * 100 / nullif(t.good, 0), 0) AS succeeded_pct
FROM c JOIN t ON t.service IS NOT DISTINCT FROM c.service
WHERE failed > 0 AND failed * 100 / t.bad >= 1 AND failed * 100 / t.bad > coalesce(succeeded * 100 / nullif(t.good, 0), 0)
