WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series
                WHERE metric = 'kafka_consumer_group_lag' GROUP BY fingerprint),
p AS (SELECT m.ts_ms, m.value, l.labels['group'] AS consumer_group, l.labels['partition'] AS partition
      FROM metric_points m JOIN labels l USING (fingerprint)
      WHERE l.labels['topic'] = 'orders' AND (isfinite(m.value) OR isinf(m.value))),
e AS (SELECT DISTINCT consumer_group, partition, unnest(range((ts_ms + 120000) - (ts_ms + 120000) % 60000 + 60000,
                                                              (ts_ms + 420000) - (ts_ms + 420000) % 60000 + 1, 60000)) AS t FROM p)
SELECT make_timestamp(e.t * 1000) AS eval_ts, e.consumer_group, e.partition, max(p.value) AS value
FROM e JOIN p ON p.consumer_group IS NOT DISTINCT FROM e.consumer_group AND p.partition IS NOT DISTINCT FROM e.partition
           AND p.ts_ms >= e.t - 420000 AND p.ts_ms < e.t - 120000
GROUP BY 1, 2, 3
