WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint), fh AS (
  SELECT p.metric, p.fingerprint, p.ts_ms - p.ts_ms % 3600000 AS ts, avg(p.value) AS av, max(p.value) AS mx,
         arg_max(p.value, (p.ts_ms, p.value)) AS latest, max(p.ts_ms) AS latest_ts
  FROM metric_points p WHERE (isfinite(p.value) OR isinf(p.value)) GROUP BY 1, 2, 3
),
rates AS (SELECT fingerprint, ts, (mx - lag(mx) OVER w) / ((ts - lag(ts) OVER w) / 1000.0) AS rate,
                 mx - lag(mx) OVER w AS d, (ts - lag(ts) OVER w) / 1000.0 AS gap
          FROM fh WHERE metric = 'system_cpu_time' WINDOW w AS (PARTITION BY fingerprint ORDER BY ts)),
f AS (SELECT fh.metric, fh.ts, fh.av, CASE WHEN r.d >= 0 AND r.gap < 86400 THEN r.rate END AS rate,
             l.labels['host_name'] AS host, coalesce(l.labels['state'], '') AS state
      FROM fh JOIN labels l USING (fingerprint) LEFT JOIN rates r ON r.fingerprint = fh.fingerprint AND r.ts = fh.ts
      WHERE l.labels['host_name'] IS NOT NULL AND NOT contains(l.labels['host_name'], 'k8s-infra-otel-agent')
        AND fh.metric IN ('system_cpu_time', 'system_memory_usage', 'system_cpu_load_average_15m')),
h AS (SELECT host, ts,
             sum(rate) FILTER (WHERE metric = 'system_cpu_time' AND state <> 'idle') AS cpu_n,
             sum(rate) FILTER (WHERE metric = 'system_cpu_time' AND state = 'iowait') AS wait_n,
             sum(rate) FILTER (WHERE metric = 'system_cpu_time') AS cpu_d,
             sum(av) FILTER (WHERE metric = 'system_memory_usage' AND state IN ('used', 'cached')) AS mem_n,
             sum(av) FILTER (WHERE metric = 'system_memory_usage') AS mem_d,
             avg(av) FILTER (WHERE metric = 'system_cpu_load_average_15m') AS load15
      FROM f GROUP BY 1, 2)
SELECT host AS host_name,
       avg(CASE WHEN cpu_d <> 0 THEN coalesce(cpu_n, 0) / cpu_d END) AS cpu,
       avg(CASE WHEN mem_d <> 0 THEN coalesce(mem_n, 0) / mem_d END) AS memory,
       avg(CASE WHEN cpu_d <> 0 THEN coalesce(wait_n, 0) / cpu_d END) AS wait,
       avg(load15) AS load15
FROM h GROUP BY 1
