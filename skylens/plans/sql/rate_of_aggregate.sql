WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint),
b AS (SELECT fingerprint, ts_ms - ts_ms % 21600000 AS ts, max(value) AS v FROM metric_points
      WHERE metric = 'system_cpu_time' AND (isfinite(value) OR isinf(value)) GROUP BY 1, 2),
h AS (SELECT l.labels['host_name'] AS host_name, ts, sum(v) AS s FROM b JOIN labels l USING (fingerprint) GROUP BY 1, 2),
r AS (SELECT host_name, ts, s - lag(s) OVER w AS d, (ts - lag(ts) OVER w) / 1000.0 AS gap FROM h WINDOW w AS (PARTITION BY host_name ORDER BY ts))
SELECT host_name, ts, d / gap AS value FROM r WHERE d >= 0 AND gap < 86400
