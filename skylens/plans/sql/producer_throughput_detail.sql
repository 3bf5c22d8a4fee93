WITH s AS (
  SELECT attrs_string['messaging.destination.name'] AS topic, service AS service, attrs_string['messaging.destination.partition.id'] AS partition, duration_ns / 1e6 AS ms, status_code, attrs_number['messaging.message.body.size'] AS size
  FROM spans WHERE kind = 4 AND attrs_string['messaging.system'] = 'kafka' AND attrs_string['messaging.destination.name'] IS NOT NULL AND service IS NOT NULL AND attrs_string['messaging.destination.partition.id'] IS NOT NULL
)
SELECT topic, service, partition, count(*) / 1209600.0 AS throughput, count(*) FILTER (WHERE status_code = 2) * 100.0 / count(*) AS error_pct, quantile_cont(ms, 0.99) AS p99_ms
FROM s GROUP BY topic, service, partition
