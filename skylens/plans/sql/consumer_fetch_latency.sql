WITH labels AS (
  SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint
), lat AS (
  SELECT l.labels['client_id'] AS client, avg(p.value) AS fetch_latency_ms
  FROM metric_points p JOIN labels l USING (fingerprint)
  WHERE p.metric = 'kafka_consumer_fetch_latency_avg' AND (isfinite(p.value) OR isinf(p.value))
  GROUP BY 1
), s AS (
  SELECT attrs_string['messaging.client_id'] AS client, service AS service, duration_ns / 1e6 AS ms, status_code, attrs_number['messaging.message.body.size'] AS size
  FROM spans WHERE kind = 5 AND attrs_string['messaging.system'] = 'kafka' AND attrs_string['messaging.client_id'] IS NOT NULL AND service IS NOT NULL
)
SELECT a.*, lat.fetch_latency_ms FROM (SELECT client, service, count(*) / 1209600.0 AS throughput
FROM s GROUP BY client, service) a LEFT JOIN lat USING (client)
