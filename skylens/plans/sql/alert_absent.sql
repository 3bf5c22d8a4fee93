WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint),
t AS (SELECT p.ts_ms FROM metric_points p JOIN labels l USING (fingerprint)
      WHERE p.metric = 'kafka_consumer_group_lag' AND l.labels['topic'] = 'orders'),
g AS (SELECT unnest(range(1772323800000, 1773532800001, 60000)) AS t),
a AS (SELECT g.t, NOT EXISTS (SELECT 1 FROM t WHERE t.ts_ms >= g.t - 600000 AND t.ts_ms < g.t) AS absent FROM g),
r AS (SELECT t, absent, t // 60000 - row_number() OVER (ORDER BY t) AS grp FROM a WHERE absent)
SELECT min(t) AS first_ts, max(t) AS last_ts, (SELECT max(ts_ms) FROM t WHERE t.ts_ms < min(r.t)) AS last_seen_ms FROM r GROUP BY grp
