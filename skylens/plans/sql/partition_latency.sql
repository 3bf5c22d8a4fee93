WITH s AS (
  SELECT attrs_string['messaging.destination.name'] AS topic, attrs_string['messaging.destination.partition.id'] AS partition, duration_ns / 1e6 AS ms, status_code, attrs_number['messaging.message.body.size'] AS size
  FROM spans WHERE kind = 4 AND attrs_string['messaging.system'] = 'kafka' AND attrs_string['messaging.destination.name'] IS NOT NULL AND attrs_string['messaging.destination.partition.id'] IS NOT NULL
)
SELECT topic, partition, quantile_cont(ms, 0.99) AS p99_ms, count(*) / 1209600.0 AS throughput
FROM s GROUP BY topic, partition
