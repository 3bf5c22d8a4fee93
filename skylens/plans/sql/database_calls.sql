WITH c AS (SELECT service, attrs_string['db.system'] AS db_system, duration_ns / 1e6 AS ms
           FROM spans WHERE kind = 3 AND map_contains(attrs_string, 'db.system'))
SELECT service, db_system, count(*) AS calls, count(*) / 1209600.0 AS rate, avg(ms) AS avg_ms FROM c GROUP BY 1, 2
UNION ALL
SELECT service, NULL AS db_system, count(*), count(*) / 1209600.0, avg(ms) FROM c GROUP BY 1
