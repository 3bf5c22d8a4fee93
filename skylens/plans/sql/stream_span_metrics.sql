SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, service, count(*) AS calls, count(*) FILTER (WHERE has_error) AS errors
FROM spans GROUP BY 1, 2
