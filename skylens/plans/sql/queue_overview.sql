WITH s AS (
  SELECT service, name, attrs_string['messaging.system'] AS system,
         CASE WHEN map_contains(attrs_string, 'messaging.destination.name') THEN attrs_string['messaging.destination.name']
              ELSE attrs_string['messaging.destination'] END AS destination,
         CASE WHEN kind = 4 THEN 'producer' ELSE 'consumer' END AS kind_name,
         duration_ns / 1e6 AS ms, status_code
  FROM spans WHERE kind IN (4, 5) AND attrs_string['messaging.system'] IN ('kafka', 'celery')
)
SELECT service, name, system, destination, kind_name, count(*) / 1209600.0 AS throughput, count(*) FILTER (WHERE status_code = 2) * 100.0 / count(*) AS error_pct, quantile_cont(ms, 0.95) AS p95_ms
FROM s WHERE service IS NOT NULL AND name IS NOT NULL AND destination IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
