WITH h AS (SELECT DISTINCT rule_id, fingerprint, ts_ms, state FROM (SELECT DISTINCT * FROM alert_history)),
o AS (SELECT *, lag(state) OVER w AS prev FROM h WINDOW w AS (PARTITION BY rule_id, fingerprint ORDER BY ts_ms, state)),
starts AS (SELECT rule_id, fingerprint, ts_ms AS s FROM o WHERE state = 'firing' AND (prev IS NULL OR prev <> 'firing')),
runs AS (SELECT st.*, (SELECT arg_min((h.ts_ms, h.state), h.ts_ms) FROM h WHERE h.rule_id = st.rule_id AND h.fingerprint = st.fingerprint
                       AND h.ts_ms > st.s AND h.state <> 'firing') AS nxt FROM starts st)
SELECT rule_id, fingerprint, s AS ts_ms, 'firing' AS kind FROM runs
UNION ALL
SELECT rule_id, fingerprint, unnest(range(s + 14400000, coalesce(nxt[1], 1773532800000), 14400000)), 'resend' FROM runs
UNION ALL
SELECT rule_id, fingerprint, nxt[1], 'resolved' FROM runs WHERE nxt[2] = 'inactive'
