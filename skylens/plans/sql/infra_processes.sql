WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint), fh AS (
  SELECT p.metric, p.fingerprint, p.ts_ms - p.ts_ms % 3600000 AS ts, avg(p.value) AS av, max(p.value) AS mx
  FROM metric_points p WHERE (isfinite(p.value) OR isinf(p.value)) GROUP BY 1, 2, 3
),
r AS (SELECT fingerprint, ts, mx - lag(mx) OVER w AS d, (ts - lag(ts) OVER w) / 1000.0 AS gap FROM fh WHERE metric = 'process_cpu_time'
      WINDOW w AS (PARTITION BY fingerprint ORDER BY ts)),
f AS (SELECT fh.metric, fh.ts, fh.av, CASE WHEN r.d >= 0 AND r.gap < 86400 THEN r.d / r.gap END AS rate,
             l.labels['host_name'] AS host, l.labels['process_pid'] AS pid, l.labels['process_executable_name'] AS exe
      FROM fh JOIN labels l USING (fingerprint) LEFT JOIN r ON r.fingerprint = fh.fingerprint AND r.ts = fh.ts
      WHERE l.labels['host_name'] IS NOT NULL AND l.labels['process_pid'] IS NOT NULL AND fh.metric IN ('process_cpu_time', 'process_memory_usage')),
h AS (SELECT host, pid, ts, sum(rate) FILTER (WHERE metric = 'process_cpu_time') AS cpu, avg(av) FILTER (WHERE metric = 'process_memory_usage') AS memory,
             max(exe) AS exe FROM f GROUP BY 1, 2, 3)
SELECT host AS host_name, pid AS process_pid, max(exe) AS process_executable_name, avg(cpu) AS cpu, avg(memory) AS memory FROM h GROUP BY 1, 2
