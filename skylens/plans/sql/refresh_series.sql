WITH l AS (SELECT resource['service.name'] AS service, (ts_ns // 3600000000000) * 3600000 AS ts, observed_ns FROM logs WHERE ts_ns <> 0),
run1 AS (SELECT service, ts, count(*)::DOUBLE AS value FROM l WHERE observed_ns <= 1772928000000000000 GROUP BY 1, 2),
run2 AS (SELECT service, ts, count(*)::DOUBLE AS value FROM l GROUP BY 1, 2)
SELECT * FROM run1 WHERE ts + 3600000 <= 1772928000000 - 300000
UNION ALL
SELECT * FROM run2 WHERE ts + 3600000 > 1772928000000 - 300000
