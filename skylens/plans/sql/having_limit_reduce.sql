WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint),
b AS (SELECT fingerprint, ts_ms - ts_ms % 3600000 AS ts, avg(value) AS v FROM metric_points
      WHERE metric = 'k8s_pod_cpu_utilization' AND (isfinite(value) OR isinf(value)) GROUP BY 1, 2),
k AS (SELECT b.* FROM b JOIN labels USING (fingerprint) WHERE v > 0.05),
s AS (SELECT fingerprint, avg(v) AS mean, arg_max(v, ts) AS last FROM k GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY mean DESC, fingerprint ASC)::INT AS rank FROM s)
SELECT r.fingerprint, l.labels['k8s_pod_name'] AS k8s_pod_name, r.rank, r.mean, r.last, r.mean AS avg
FROM r JOIN labels l USING (fingerprint) WHERE r.rank <= 10
