WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint)
SELECT l.labels['service_name'] AS service_name, p.ts_ms - p.ts_ms % 21600000 AS ts, sum(p.value) AS increase, sum(p.value) / 21600.0 AS rate
FROM metric_points p JOIN labels l USING (fingerprint) WHERE p.metric = 'span_calls_total' AND (isfinite(p.value) OR isinf(p.value)) GROUP BY 1, 2
