SELECT metric, fingerprint, ts_ms - ts_ms % 300000 AS ts_ms, arg_max(value, (ts_ms, value)) AS last,
       min(value) AS min, max(value) AS max, sum(value) AS sum, count(*) AS count
FROM metric_points WHERE isfinite(value) OR isinf(value) GROUP BY 1, 2, 3
