WITH h AS (
  SELECT service, ts_ns // 3600000000000 * 3600000 AS ts, avg(duration_ns / 1e6) FILTER (has_error) AS a,
         avg(duration_ns / 1e6) FILTER (NOT has_error) AS b, count(*) FILTER (has_error) AS c, count(*) AS d
  FROM spans GROUP BY 1, 2)
SELECT 'extra_ms' AS formula, service, ts, a - b AS value FROM h WHERE a IS NOT NULL AND b IS NOT NULL
UNION ALL
SELECT 'error_pct', service, ts, c * 100.0 / d FROM h
