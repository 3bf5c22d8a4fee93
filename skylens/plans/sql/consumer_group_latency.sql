WITH s AS (
  SELECT attrs_string['messaging.destination.name'] AS topic, attrs_string['messaging.destination.partition.id'] AS partition,
         attrs_string['messaging.kafka.consumer.group'] AS grp, service, duration_ns / 1e6 AS ms, status_code
  FROM spans WHERE kind = 5 AND attrs_string['messaging.system'] = 'kafka'
)
SELECT topic, partition, grp, service, quantile_cont(ms, 0.99) AS p99_ms,
       count(*) FILTER (WHERE status_code = 2) * 100.0 / count(*) AS error_pct, count(*) / 1209600.0 AS throughput
FROM s WHERE topic IS NOT NULL AND partition IS NOT NULL AND grp IS NOT NULL AND service IS NOT NULL
GROUP BY 1, 2, 3, 4
