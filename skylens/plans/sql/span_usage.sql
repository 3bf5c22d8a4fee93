SELECT service, (ts_ns // 21600000000000) * 21600000 AS ts, count(*) AS count FROM spans GROUP BY 1, 2
