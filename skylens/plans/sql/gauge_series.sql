WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint),
p AS (SELECT fingerprint, ts_ms - ts_ms % 21600000 AS ts, value FROM metric_points WHERE metric = 'k8s_pod_memory_usage' AND (isfinite(value) OR isinf(value))),
a AS (SELECT fingerprint, ts, avg(value) AS av, max(value) AS mx FROM p GROUP BY 1, 2)
SELECT 'avg_sum' AS combo, coalesce(l.labels['k8s_namespace_name'], '') AS k8s_namespace_name, ts, sum(av) AS value FROM a JOIN labels l USING (fingerprint) GROUP BY 2, 3
UNION ALL
SELECT 'max_max', coalesce(l.labels['k8s_namespace_name'], ''), ts, max(mx) FROM a JOIN labels l USING (fingerprint) GROUP BY 2, 3
