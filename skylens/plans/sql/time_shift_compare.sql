WITH s AS (SELECT resource['service.name'] AS service, (ts_ns // 3600000000000) * 3600000 AS ts, count(*)::DOUBLE AS v
           FROM logs WHERE severity_number >= 17 AND resource['service.name'] IS NOT NULL GROUP BY 1, 2),
keys AS (SELECT service, ts FROM s UNION SELECT service, ts + 86400000 FROM s)
SELECT k.service, k.ts, c.v AS current, p.v AS previous
FROM keys k LEFT JOIN s c ON c.service = k.service AND c.ts = k.ts
LEFT JOIN s p ON p.service = k.service AND p.ts = k.ts - 86400000
WHERE k.ts >= 1772409600000 AND k.ts < 1773532800000
