WITH h AS (SELECT DISTINCT * FROM alert_history WHERE rule_id = 'r-13' AND state = 'firing' AND state_changed)
SELECT h.fingerprint, h.ts_ms AS alert_ts_ms, l.id, l.ts_ns
FROM h JOIN logs l ON l.resource['service.name'] = h.labels['service.name']
WHERE l.severity_text = 'ERROR' AND l.ts_ns BETWEEN (h.ts_ms - 300000) * 1000000 AND h.ts_ms * 1000000
