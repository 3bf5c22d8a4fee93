WITH p AS (SELECT fingerprint, ts_ms - ts_ms % 21600000 AS ts, value FROM metric_points
           WHERE metric = 'k8s_pod_cpu_utilization' AND (isfinite(value) OR isinf(value)) AND ts_ms >= 1772323200000 AND ts_ms < 1773532800000),
a AS (SELECT fingerprint, ts, avg(value) AS av, sum(value) AS s, min(value) AS mn, max(value) AS mx, count(*)::DOUBLE AS c FROM p GROUP BY 1, 2)
SELECT fingerprint, ts, fn, value FROM a UNPIVOT (value FOR fn IN (av AS 'avg', s AS 'sum', mn AS 'min', mx AS 'max', c AS 'count'))
