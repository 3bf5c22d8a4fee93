WITH e AS (SELECT resource['service.name'] AS service, ts_ns FROM logs
           WHERE severity_number >= 17 AND resource['service.name'] IS NOT NULL AND ts_ns <> 0),
top AS (SELECT service FROM e GROUP BY service ORDER BY count(*) DESC, service ASC LIMIT 5)
SELECT service, (ts_ns // 3600000000000) * 3600000 AS ts, count(*)::DOUBLE AS value
FROM e WHERE service IN (SELECT service FROM top) GROUP BY 1, 2
