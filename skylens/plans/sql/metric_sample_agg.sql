WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint),
p AS (SELECT l.labels['topic'] AS topic, m.ts_ms - m.ts_ms % 3600000 AS ts, m.value FROM metric_points m JOIN labels l USING (fingerprint)
      WHERE m.metric = 'kafka_consumer_group_lag' AND (isfinite(m.value) OR isinf(m.value))),
a AS (SELECT topic, ts, sum(value) AS s, avg(value) AS av, min(value) AS mn, max(value) AS mx, count(*)::DOUBLE AS c,
             count(DISTINCT value)::DOUBLE AS cd, quantile_cont(value, 0.9) AS p90 FROM p GROUP BY 1, 2)
SELECT topic, ts, fn, value FROM a UNPIVOT (value FOR fn IN (s AS 'sum', av AS 'avg', mn AS 'min', mx AS 'max', c AS 'count', cd AS 'count_distinct', p90 AS 'p90'))
