WITH s AS (
  SELECT attrs_string['messaging.destination.name'] AS topic, attrs_string['messaging.destination.partition.id'] AS partition, attrs_string['messaging.kafka.consumer.group'] AS grp, service AS service, duration_ns / 1e6 AS ms, status_code, attrs_number['messaging.message.body.size'] AS size
  FROM spans WHERE kind = 5 AND attrs_string['messaging.system'] = 'kafka' AND attrs_string['messaging.destination.name'] IS NOT NULL AND attrs_string['messaging.destination.partition.id'] IS NOT NULL AND attrs_string['messaging.kafka.consumer.group'] IS NOT NULL AND service IS NOT NULL
)
SELECT topic, partition, grp, service, quantile_cont(ms, 0.99) AS p99_ms, count(*) FILTER (WHERE status_code = 2) * 100.0 / count(*) AS error_pct, count(*) / 1209600.0 AS throughput, avg(size) AS avg_msg_size
FROM s GROUP BY topic, partition, grp, service
