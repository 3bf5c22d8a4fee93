WITH b AS (SELECT fingerprint, ts_ms - ts_ms % 3600000 AS ts, avg(value) AS v FROM metric_points
           WHERE metric = 'k8s_pod_cpu_utilization' AND (isfinite(value) OR isinf(value)) GROUP BY 1, 2)
SELECT fingerprint, ts, v AS base,
       CASE WHEN v < 0.1 THEN NULL ELSE v END AS cut_min,
       CASE WHEN v > 0.9 THEN NULL ELSE v END AS cut_max,
       greatest(v, 0.1) AS clamp_min, least(v, 0.9) AS clamp_max, abs(v) AS abs_value,
       CASE WHEN v = 0 THEN '-inf'::DOUBLE WHEN v < 0 THEN 'nan'::DOUBLE ELSE log10(v) END AS log10_value
FROM b
