WITH b AS (SELECT fingerprint, ts_ms - ts_ms % 21600000 AS ts, max(value) AS v FROM metric_points
           WHERE metric = 'system_cpu_time' AND (isfinite(value) OR isinf(value)) GROUP BY 1, 2),
r AS (SELECT fingerprint, ts, v, coalesce(lag(v) OVER w, 0) AS pv, coalesce(lag(ts) OVER w, 1772323200000) AS pt
      FROM b WINDOW w AS (PARTITION BY fingerprint ORDER BY ts))
SELECT fingerprint, ts, CASE WHEN v - pv < 0 THEN v ELSE (v - pv) / ((ts - pt) / 1000.0) END AS value FROM r
