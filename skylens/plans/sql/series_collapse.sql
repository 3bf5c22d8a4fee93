WITH b AS (SELECT fingerprint, ts_ms - ts_ms % 3600000 AS ts, avg(value) AS v FROM metric_points
           WHERE metric = 'kafka_consumer_group_lag' AND (isfinite(value) OR isinf(value)) GROUP BY 1, 2)
SELECT ts, sum(v) AS sum, avg(v) AS avg, min(v) AS min, max(v) AS max FROM b GROUP BY ts
