WITH h AS (SELECT DISTINCT * FROM alert_history WHERE state = 'firing' AND state_changed AND cardinality(labels) > 0)
SELECT rule_id, fingerprint, arg_max(labels, ts_ms) AS labels, count(*) AS firings FROM h GROUP BY 1, 2
