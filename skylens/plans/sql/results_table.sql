WITH a AS (SELECT resource['service.name'] AS service, count(*)::DOUBLE AS a FROM logs
           WHERE severity_number >= 17 AND resource['service.name'] IS NOT NULL GROUP BY 1),
b AS (SELECT service, count(*)::DOUBLE AS b, count(*) FILTER (WHERE status_code = 2) * 100.0 / count(*) AS c
      FROM spans WHERE service IS NOT NULL GROUP BY 1),
t AS (SELECT coalesce(a.service, b.service) AS service, a.a, b.b, b.c FROM a FULL JOIN b ON a.service = b.service)
SELECT service,
  CASE WHEN a IS NULL THEN NULL WHEN abs(a) < 1e-6 THEN 0 WHEN abs(a) < 0.01 THEN round(a, (1 - floor(log10(abs(a))))::INT) ELSE round(a, 2) END AS a,
  CASE WHEN b IS NULL THEN NULL WHEN abs(b) < 1e-6 THEN 0 WHEN abs(b) < 0.01 THEN round(b, (1 - floor(log10(abs(b))))::INT) ELSE round(b, 2) END AS b,
  CASE WHEN c IS NULL THEN NULL WHEN abs(c) < 1e-6 THEN 0 WHEN abs(c) < 0.01 THEN round(c, (1 - floor(log10(abs(c))))::INT) ELSE round(c, 2) END AS c
FROM t
