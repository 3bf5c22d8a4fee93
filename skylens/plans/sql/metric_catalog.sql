WITH latest AS (
  SELECT metric, arg_min((type, unit, description, is_monotonic), (-ts_ms, fingerprint)) AS m FROM metric_series GROUP BY metric
), t AS (
  SELECT metric, CASE WHEN bool_or(temporality = 'Delta') THEN 'Delta' WHEN bool_or(temporality = 'Cumulative') THEN 'Cumulative' ELSE 'Unspecified' END AS temporality,
         count(DISTINCT fingerprint) AS n_series,
         coalesce(list_sort(list(DISTINCT TRY_CAST(labels['le'] AS DOUBLE)) FILTER (WHERE TRY_CAST(labels['le'] AS DOUBLE) IS NOT NULL)), []) AS le_bounds
  FROM metric_series GROUP BY metric
)
SELECT t.metric, l.m[1] AS type, l.m[2] AS unit, l.m[3] AS description, l.m[4] AS is_monotonic, t.temporality, t.le_bounds, t.n_series
FROM t JOIN latest l USING (metric)
