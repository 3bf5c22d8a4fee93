WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint),
s AS (SELECT l.labels['service_name'] AS service_name, TRY_CAST(l.labels['le'] AS DOUBLE) AS le, p.ts_ms - p.ts_ms % 21600000 AS ts,
             sum(p.value) / 21600.0 AS c
      FROM metric_points p JOIN labels l USING (fingerprint)
      WHERE p.metric = 'span_latency_bucket' AND (isfinite(p.value) OR isinf(p.value)) GROUP BY 1, 2, 3),
m AS (SELECT service_name, ts, le, max(c) OVER (PARTITION BY service_name, ts ORDER BY le ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
             row_number() OVER (PARTITION BY service_name, ts ORDER BY le) AS i, count(*) OVER (PARTITION BY service_name, ts) AS n
      FROM s WHERE le IS NOT NULL),
t AS (SELECT service_name, ts, max(c) FILTER (WHERE le = 'inf'::DOUBLE) AS total, max(n) AS n FROM m GROUP BY 1, 2),
hit AS (SELECT m.service_name, m.ts, min(m.i) AS i FROM m JOIN t USING (service_name, ts) WHERE m.c >= 0.99 * t.total GROUP BY 1, 2),
cur AS (SELECT h.service_name, h.ts, h.i, m.le, m.c FROM hit h JOIN m USING (service_name, ts, i)),
prv AS (SELECT h.service_name, h.ts, m.le, m.c FROM hit h JOIN m ON m.service_name = h.service_name AND m.ts = h.ts AND m.i = h.i - 1)
SELECT c.service_name, c.ts,
       CASE WHEN c.i = t.n THEN p.le
            WHEN c.i = 1 AND c.le <= 0 THEN c.le
            ELSE coalesce(p.le, 0) + (c.le - coalesce(p.le, 0)) * (0.99 * t.total - coalesce(p.c, 0)) / (c.c - coalesce(p.c, 0)) END AS value
FROM cur c JOIN t USING (service_name, ts) LEFT JOIN prv p USING (service_name, ts)
WHERE t.n >= 2 AND t.total > 0
