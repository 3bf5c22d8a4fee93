WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint),
b AS (SELECT fingerprint, ts_ms - ts_ms % 21600000 AS ts, max(value) AS v FROM metric_points
      WHERE metric = 'process_cpu_time' AND (isfinite(value) OR isinf(value)) GROUP BY 1, 2),
r AS (SELECT fingerprint, ts, v - lag(v) OVER w AS d, (ts - lag(ts) OVER w) / 1000.0 AS gap
      FROM b WINDOW w AS (PARTITION BY fingerprint ORDER BY ts))
SELECT l.labels['host_name'] AS host_name, r.ts, sum(r.d) AS value
FROM r JOIN labels l USING (fingerprint) WHERE r.d >= 0 AND r.gap < 86400 GROUP BY 1, 2
