WITH s AS (SELECT * FROM spans WHERE service IS NOT NULL),
a AS (SELECT service, kind, (ts_ns // 3600000000000) * 3600000 AS ts, count(*)::DOUBLE AS v FROM s WHERE has_error GROUP BY 1, 2, 3),
b AS (SELECT service, (ts_ns // 3600000000000) * 3600000 AS ts, count(*)::DOUBLE AS v FROM s GROUP BY 1, 2),
sets AS (SELECT DISTINCT service, kind FROM a
         UNION ALL SELECT DISTINCT service, NULL::INT FROM b WHERE service NOT IN (SELECT service FROM a)),
keys AS (SELECT DISTINCT sets.service, sets.kind, b.ts FROM sets JOIN b USING (service)
         UNION SELECT service, kind, ts FROM a),
v AS (SELECT k.service, k.kind, k.ts, coalesce(a.v, 0) * 100.0 / coalesce(b.v, 0) AS value
      FROM keys k LEFT JOIN a ON a.service = k.service AND a.kind IS NOT DISTINCT FROM k.kind AND a.ts = k.ts
      LEFT JOIN b ON b.service = k.service AND b.ts = k.ts)
SELECT * FROM v WHERE isfinite(value)
