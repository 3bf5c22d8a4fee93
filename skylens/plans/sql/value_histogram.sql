WITH b AS (SELECT fingerprint, ts_ms - ts_ms % 3600000 AS ts, avg(value) AS v FROM metric_points
           WHERE metric = 'k8s_pod_cpu_utilization' AND (isfinite(value) OR isinf(value)) GROUP BY 1, 2)
SELECT floor(v / 0.05)::BIGINT AS bin_index, floor(v / 0.05) * 0.05 AS bin_start, count(*) AS count FROM b GROUP BY 1, 2
