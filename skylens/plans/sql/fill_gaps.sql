WITH e AS (SELECT resource['service.name'] AS service, (ts_ns // 3600000000000) * 3600000 AS ts
           FROM logs WHERE severity_number >= 17 AND resource['service.name'] IS NOT NULL),
svc AS (SELECT DISTINCT service FROM e),
grid AS (SELECT unnest(range(1772323200000, 1773529200001, 3600000)) AS ts),
c AS (SELECT service, ts, count(*)::DOUBLE AS v FROM e GROUP BY 1, 2)
SELECT s.service, g.ts, coalesce(c.v, 0.0) AS value FROM svc s CROSS JOIN grid g
LEFT JOIN c ON c.service = s.service AND c.ts = g.ts
