WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint),
m AS (SELECT fingerprint, max(value) AS m FROM metric_points WHERE metric = 'kafka_consumer_group_lag' AND (isfinite(value) OR isinf(value)) GROUP BY fingerprint)
SELECT l.labels['group'] AS consumer_group, l.labels['topic'] AS topic, l.labels['partition'] AS partition, avg(m.m) AS lag, count(*) AS n_series
FROM m JOIN labels l USING (fingerprint) GROUP BY 1, 2, 3
