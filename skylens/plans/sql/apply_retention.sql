WITH t AS (
  SELECT 'logs' AS signal, CASE WHEN event_time <= TIMESTAMP '2026-03-05' THEN 'deleted'
                                WHEN event_time <= TIMESTAMP '2026-03-12' THEN 'cold' ELSE 'hot' END AS tier FROM logs
  UNION ALL
  SELECT 'spans', CASE WHEN event_time <= TIMESTAMP '2026-03-05' THEN 'deleted'
                       WHEN event_time <= TIMESTAMP '2026-03-12' THEN 'cold' ELSE 'hot' END FROM spans
), g AS (SELECT s.signal, x.tier FROM (VALUES ('logs'), ('spans')) s(signal), (VALUES ('hot'), ('cold'), ('deleted')) x(tier))
SELECT g.signal, g.tier, count(t.tier) AS rows FROM g LEFT JOIN t ON t.signal = g.signal AND t.tier = g.tier GROUP BY 1, 2
