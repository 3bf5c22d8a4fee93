WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint)
SELECT p.fingerprint, p.ts_ms, p.value, l.labels['k8s_namespace_name'] AS k8s_namespace_name, l.labels['k8s_pod_name'] AS k8s_pod_name
FROM metric_points p JOIN labels l USING (fingerprint)
WHERE p.metric = 'k8s_pod_cpu_utilization'
  AND coalesce(l.labels['k8s_namespace_name'], '') IN ('shop', 'payments')
  AND coalesce(l.labels['k8s_pod_name'], '') LIKE 'api-%'
