WITH p(period, a, b) AS (VALUES ('incident', 1773122400000, 1773144000000), ('before', 1773036000000, 1773057600000)),
s AS (SELECT period, service, has_error, duration_ns / 1e6 AS ms FROM spans JOIN p ON ts_ns >= a * 1000000 AND ts_ns < b * 1000000 WHERE service IS NOT NULL),
l AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS l FROM metric_series GROUP BY fingerprint),
h AS (
  SELECT period, a, fingerprint, ts_ms // 3600000 * 3600000 AS ts, max(value) AS v FROM metric_points JOIN p ON ts_ms >= a - 3600000 AND ts_ms < b
  WHERE metric = 'system_cpu_time' AND NOT isnan(value) GROUP BY ALL),
d AS (SELECT *, v - lag(v) OVER (PARTITION BY period, fingerprint ORDER BY ts) AS d FROM h),
m AS (
  SELECT 'calls' AS measure, service AS source, period, count(*)::DOUBLE AS v FROM s GROUP BY ALL
  UNION ALL SELECT 'error_pct', service, period, count(*) FILTER (has_error) * 100 / count(*) FROM s GROUP BY ALL
  UNION ALL SELECT 'p99_ms', service, period, quantile_cont(ms, 0.99) FROM s GROUP BY ALL
  UNION ALL SELECT 'error_logs', resource['service.name'], period, count(*) FROM logs JOIN p ON ts_ns >= a * 1000000 AND ts_ns < b * 1000000 WHERE severity_number >= 17 GROUP BY ALL
  UNION ALL SELECT 'busy_cpu_s', l['host_name'], period, sum(d) FROM d JOIN l USING (fingerprint) WHERE d >= 0 AND ts >= a AND coalesce(l['state'], '') <> 'idle' GROUP BY ALL),
w AS (SELECT measure, source, max(v) FILTER (period = 'incident') AS i, max(v) FILTER (period = 'before') AS b FROM m WHERE source IS NOT NULL GROUP BY ALL)
SELECT measure, source, CASE WHEN measure IN ('calls', 'error_logs') THEN coalesce(i, 0) ELSE i END AS incident, CASE WHEN measure IN ('calls', 'error_logs') THEN coalesce(b, 0) ELSE b END AS before FROM w
