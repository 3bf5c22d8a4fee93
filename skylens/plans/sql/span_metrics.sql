SELECT (ts_ns // 60000000000) * 60000 AS minute_ms, service, name AS operation, kind, status_code,
       count(*) AS calls, sum(duration_ns / 1e6) AS duration_sum_ms,
       [count(*) FILTER (WHERE duration_ns / 1e6 <= 0.1),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 1),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 2),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 6),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 10),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 50),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 100),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 250),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 500),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 1000),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 1400),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 2000),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 5000),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 10000),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 20000),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 50000),
         count(*) FILTER (WHERE duration_ns / 1e6 <= 60000),
         count(*)] AS bucket_counts
FROM spans GROUP BY 1, 2, 3, 4, 5
