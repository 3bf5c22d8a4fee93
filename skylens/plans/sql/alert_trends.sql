WITH c AS (SELECT DISTINCT rule_id, ts_ms, overall_state FROM alert_history WHERE overall_state_changed),
f AS (
  SELECT rule_id, ts_ms AS fired, (SELECT min(r.ts_ms) FROM c r WHERE r.rule_id = f.rule_id AND r.overall_state = 'inactive' AND r.ts_ms > f.ts_ms) AS resolved
  FROM c f WHERE overall_state = 'firing'),
d AS (SELECT rule_id, CAST(epoch_ms(fired) AS DATE) AS day, count(*) AS n, avg((resolved - fired) / 1000.0) AS s FROM f GROUP BY 1, 2),
days AS (SELECT DISTINCT rule_id, CASE WHEN day < DATE '2026-03-08' THEN day + 7 ELSE day END AS day FROM d WHERE day BETWEEN DATE '2026-03-01' AND DATE '2026-03-14')
SELECT rule_id, CAST(days.day AS DATE) AS day, coalesce(a.n, 0) AS firings, a.s AS avg_resolve_s, coalesce(b.n, 0) AS prev_firings, b.s AS prev_avg_resolve_s
FROM days LEFT JOIN d a USING (rule_id, day) LEFT JOIN d b ON b.rule_id = days.rule_id AND b.day + 7 = days.day
