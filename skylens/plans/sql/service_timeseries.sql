SELECT service, (ts_ns // 21600000000000) * 21600000 AS ts,
       quantile_cont(duration_ns / 1e6, 0.5) AS p50_ms,
       quantile_cont(duration_ns / 1e6, 0.9) AS p90_ms,
       quantile_cont(duration_ns / 1e6, 0.99) AS p99_ms,
       count(*) / 21600.0 AS ops_per_s,
       count(*) FILTER (WHERE status_code = 2) * 100.0 / count(*) AS error_pct
FROM spans WHERE kind = 2
GROUP BY 1, 2
