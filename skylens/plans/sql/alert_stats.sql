WITH c AS (SELECT DISTINCT rule_id, ts_ms, overall_state FROM alert_history WHERE overall_state_changed),
f AS (SELECT DISTINCT rule_id, ts_ms FROM c WHERE overall_state = 'firing'),
r AS (SELECT DISTINCT rule_id, ts_ms FROM c WHERE overall_state = 'inactive'),
p AS (SELECT f.rule_id, f.ts_ms AS fired, (SELECT min(r.ts_ms) FROM r WHERE r.rule_id = f.rule_id AND r.ts_ms > f.ts_ms) AS resolved FROM f)
SELECT rule_id, CASE WHEN fired >= 1772928000000 THEN 'current' ELSE 'previous' END AS period,
       count(*) AS triggers, avg((resolved - fired) / 1000.0) AS avg_resolve_s
FROM p WHERE fired >= 1772323200000 AND fired < 1773532800000 GROUP BY 1, 2
