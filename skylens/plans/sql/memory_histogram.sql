WITH l AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint),
s AS (
  SELECT coalesce(l.labels['k8s_namespace_name'], '') AS ns, value AS v FROM metric_points JOIN l USING (fingerprint)
  WHERE metric = 'k8s_pod_memory_usage' AND isfinite(value)),
g AS (SELECT min(d) AS gap FROM (SELECT v - lag(v) OVER (ORDER BY v) AS d FROM (SELECT DISTINCT v FROM s) x) y),
p AS (SELECT m * pow(10, k) AS w FROM (SELECT unnest([1, 2, 2.5, 4, 5]) AS m) a, (SELECT unnest(range(-9, 10)) AS k) b WHERE NOT (m = 2.5 AND k = 0)),
w AS (SELECT coalesce(min(w), 5e9) AS w FROM p WHERE w > (SELECT (max(v) - min(v)) / 30 FROM s) AND w >= (SELECT coalesce(gap, 0) FROM g))
SELECT ns AS k8s_namespace_name, floor(v / w) * w AS bin_start, w AS width, count(*) AS count FROM s, w GROUP BY ALL
