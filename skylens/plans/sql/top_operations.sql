SELECT name,
       quantile_cont(duration_ns / 1e6, 0.5) AS p50_ms,
       quantile_cont(duration_ns / 1e6, 0.95) AS p95_ms,
       quantile_cont(duration_ns / 1e6, 0.99) AS p99_ms,
       count(*) AS calls,
       count(*) FILTER (WHERE status_code = 2) AS errors
FROM spans WHERE service = 'checkout'
GROUP BY name
