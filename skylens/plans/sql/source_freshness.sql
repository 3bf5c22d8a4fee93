WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint)
SELECT 'logs' AS signal, resource['service.name'] AS source, max(observed_ns // 1000000) AS last_ms
FROM logs WHERE resource['service.name'] IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'metrics', l.labels['host_name'], max(p.ts_ms)
FROM metric_points p JOIN labels l USING (fingerprint) WHERE l.labels['host_name'] IS NOT NULL GROUP BY 2
