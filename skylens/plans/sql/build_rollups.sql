WITH p AS (SELECT * FROM metric_points WHERE (isfinite(value) OR isinf(value)))
SELECT 300 AS grain_s, metric, fingerprint, ts_ms - ts_ms % 300000 AS ts_ms, arg_max(value, (ts_ms, value)) AS last, max(ts_ms) AS last_ts_ms,
       min(value) AS min, max(value) AS max, sum(value) AS sum, count(*) AS count FROM p GROUP BY 2, 3, 4
UNION ALL
SELECT 1800, metric, fingerprint, ts_ms - ts_ms % 1800000, arg_max(value, (ts_ms, value)), max(ts_ms), min(value), max(value), sum(value), count(*) FROM p GROUP BY 2, 3, 4
