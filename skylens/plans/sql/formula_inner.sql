WITH a AS (SELECT service, (ts_ns // 3600000000000) * 3600000 AS ts, count(*)::DOUBLE AS v FROM spans WHERE kind = 2 GROUP BY 1, 2),
b AS (SELECT resource['service.name'] AS service, (ts_ns // 3600000000000) * 3600000 AS ts, count(*)::DOUBLE AS v FROM logs
      WHERE severity_number >= 17 AND ts_ns <> 0 GROUP BY 1, 2)
SELECT a.service, a.ts, a.v / b.v AS value FROM a JOIN b ON a.service = b.service AND a.ts = b.ts
