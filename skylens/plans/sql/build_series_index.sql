WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint),
m AS (SELECT fingerprint, arg_min(metric, (-ts_ms, metric)) AS metric FROM metric_series GROUP BY fingerprint),
g AS (SELECT * FROM (VALUES ('1h', 3600000), ('6h', 21600000), ('1d', 86400000), ('1w', 604800000)) g(grain, ms))
SELECT g.grain, p.fingerprint, p.ts_ms - p.ts_ms % g.ms AS bucket_ms, m.metric, l.labels, count(*) AS n_samples
FROM metric_points p JOIN labels l USING (fingerprint) JOIN m USING (fingerprint), g
GROUP BY g.grain, p.fingerprint, p.ts_ms - p.ts_ms % g.ms, m.metric, l.labels
