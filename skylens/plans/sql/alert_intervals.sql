WITH c AS (SELECT DISTINCT rule_id, ts_ms, overall_state FROM alert_history
           WHERE overall_state_changed AND overall_state IN ('firing', 'inactive')),
m AS (SELECT *, lag(overall_state) OVER (PARTITION BY rule_id ORDER BY ts_ms, overall_state) AS prev FROM c),
k AS (SELECT * FROM m WHERE prev IS NULL OR prev <> overall_state)
SELECT rule_id, overall_state AS state, ts_ms AS start_ms,
       coalesce(lead(ts_ms) OVER (PARTITION BY rule_id ORDER BY ts_ms, overall_state), 1773532800000) AS end_ms
FROM k
