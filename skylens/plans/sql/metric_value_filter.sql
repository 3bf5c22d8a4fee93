WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint),
b AS (SELECT fingerprint, ts_ms - ts_ms % 3600000 AS ts, arg_max(value, (ts_ms, value)) AS v FROM metric_points
      WHERE metric = 'k8s_pod_phase' AND (isfinite(value) OR isinf(value)) GROUP BY 1, 2)
SELECT coalesce(l.labels['k8s_namespace_name'], '') AS k8s_namespace_name, ts, count(*)::DOUBLE AS count
FROM b JOIN labels l USING (fingerprint) WHERE v = 2 GROUP BY 1, 2
