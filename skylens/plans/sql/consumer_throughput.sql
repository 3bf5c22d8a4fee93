WITH s AS (
  SELECT attrs_string['messaging.destination.name'] AS topic, service AS service, duration_ns / 1e6 AS ms, status_code, attrs_number['messaging.message.body.size'] AS size
  FROM spans WHERE kind = 5 AND attrs_string['messaging.system'] = 'kafka' AND attrs_string['messaging.destination.name'] IS NOT NULL AND service IS NOT NULL
)
SELECT topic, service, count(*) / 1209600.0 AS throughput, count(*) FILTER (WHERE status_code = 2) * 100.0 / count(*) AS error_pct, avg(ms) AS avg_ms, count(*) / 1209600.0 AS msg_rate, coalesce(sum(size), 0) / 1209600.0 AS byte_rate
FROM s GROUP BY topic, service
