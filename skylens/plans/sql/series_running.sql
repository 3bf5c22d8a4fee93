WITH b AS (SELECT fingerprint, ts_ms - ts_ms % 3600000 AS ts, sum(value) AS v0 FROM metric_points
           WHERE metric = 'span_calls_total' AND (isfinite(value) OR isinf(value)) GROUP BY 1, 2),
c AS (SELECT fingerprint, ts, CASE WHEN v0 < 5 THEN NULL ELSE v0 END AS v FROM b),
d AS (SELECT fingerprint, ts, v - lag(v) OVER w AS value, row_number() OVER w AS rn,
             sum(coalesce(v, 0)) OVER (PARTITION BY fingerprint ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cs
      FROM c WINDOW w AS (PARTITION BY fingerprint ORDER BY ts))
SELECT 'runningDiff' AS fn, fingerprint, ts, value FROM d WHERE rn > 1
UNION ALL SELECT 'cumSum', fingerprint, ts, cs FROM d
