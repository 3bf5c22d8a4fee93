WITH labels AS (
  SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint
), rate AS (
  SELECT l.labels['topic'] AS topic, l.labels['service_name'] AS service, avg(p.value) AS byte_rate
  FROM metric_points p JOIN labels l USING (fingerprint)
  WHERE p.metric = 'kafka_producer_byte_rate' AND (isfinite(p.value) OR isinf(p.value))
  GROUP BY 1, 2
), s AS (
  SELECT attrs_string['messaging.destination.name'] AS topic, service AS service, duration_ns / 1e6 AS ms, status_code, attrs_number['messaging.message.body.size'] AS size
  FROM spans WHERE kind = 4 AND attrs_string['messaging.system'] = 'kafka' AND attrs_string['messaging.destination.name'] IS NOT NULL AND service IS NOT NULL
)
SELECT a.*, r.byte_rate FROM (SELECT topic, service, count(*) / 1209600.0 AS throughput, count(*) FILTER (WHERE status_code = 2) * 100.0 / count(*) AS error_pct, quantile_cont(ms, 0.99) AS p99_ms
FROM s GROUP BY topic, service) a LEFT JOIN rate r USING (topic, service)
