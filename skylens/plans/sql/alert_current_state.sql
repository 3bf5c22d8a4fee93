SELECT rule_id, fingerprint, ts_ms, state, overall_state, value FROM (
  SELECT *, row_number() OVER (PARTITION BY rule_id, fingerprint ORDER BY ts_ms DESC, state ASC) AS rn FROM alert_history)
WHERE rn = 1
