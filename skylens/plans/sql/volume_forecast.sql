WITH l AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS l FROM metric_series GROUP BY fingerprint),
s AS (
  SELECT coalesce(l['k8s_persistentvolumeclaim_name'], '') AS a, coalesce(l['k8s_namespace_name'], '') AS b, coalesce(l['k8s_cluster_name'], '') AS c, ts_ms, value
  FROM metric_points JOIN l USING (fingerprint) WHERE metric = 'k8s_volume_available' AND NOT isnan(value)),
w AS (SELECT *, max(ts_ms) OVER (PARTITION BY a, b, c) AS last_ms FROM s),
d AS (SELECT *, (ts_ms - last_ms) / 86400000.0 AS x FROM w WHERE ts_ms > last_ms - 86400000),
f AS (
  SELECT a, b, c, last_ms, CASE WHEN min(x) = 0 THEN avg(value) ELSE regr_intercept(value, x) END AS free, CASE WHEN min(x) < 0 THEN regr_slope(value, x) END AS slope
  FROM d GROUP BY ALL)
SELECT a AS k8s_persistentvolumeclaim_name, b AS k8s_namespace_name, c AS k8s_cluster_name, last_ms, free AS free_bytes, slope AS bytes_per_day,
       CASE WHEN slope IS NULL THEN NULL WHEN free <= 0 THEN 0 WHEN slope <= -1 THEN free / -slope END AS days_left
FROM f
