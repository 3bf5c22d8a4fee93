WITH h AS (SELECT DISTINCT * FROM alert_history WHERE state = 'firing' AND state_changed)
SELECT h.rule_id, h.fingerprint, h.ts_ms,
       map_concat(map_from_entries(list_filter(map_entries(r.labels), lambda e: NOT map_contains(h.labels, e.key))), h.labels) AS labels,
       h.rule_name || ': value ' || CASE WHEN isnan(h.value) THEN 'NaN' ELSE printf('%.2f', h.value) END
         || ' crosses ' || printf('%.2f', r.target) AS summary
FROM h LEFT JOIN alert_rules r USING (rule_id)
