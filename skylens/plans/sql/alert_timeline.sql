WITH h AS (SELECT DISTINCT * FROM alert_history WHERE rule_id = 'r-03' AND state_changed)
SELECT fingerprint, ts_ms, state, value, count(*) OVER () AS total FROM h
