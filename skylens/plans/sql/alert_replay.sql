WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint),
s AS (SELECT l.labels['k8s_pod_name'] AS pod, ts, max(v) AS v FROM (
        SELECT fingerprint, ts_ms - ts_ms % 60000 AS ts, avg(value) AS v FROM metric_points
        WHERE metric = 'k8s_pod_cpu_utilization' AND (isfinite(value) OR isinf(value)) GROUP BY 1, 2) x
      JOIN labels l USING (fingerprint) GROUP BY 1, 2),
g AS (SELECT unnest(range(1772323620000, 1773532800001, 60000)) AS t),
e AS (SELECT t, row_number() OVER (ORDER BY t) AS idx FROM g WHERE NOT ((t > 1772661600000 AND t < 1772674200000) OR (t > 1772348400000 AND t < 1772355600000) OR (t > 1772866800000 AND t < 1772874000000) OR (t > 1772953200000 AND t < 1772960400000))),
pods AS (SELECT DISTINCT pod FROM s WHERE v > 0.9),
m AS (SELECT e.t, e.idx, p.pod, (SELECT arg_min(s.v, s.ts) FROM s WHERE s.pod = p.pod AND s.v > 0.9 AND s.ts >= e.t - 420000 AND s.ts < e.t - 120000) AS val
      FROM e, pods p),
st AS (SELECT *, lag(val IS NOT NULL) OVER (PARTITION BY pod ORDER BY idx) AS prev FROM m)
SELECT t AS eval_ts, pod AS k8s_pod_name, CASE WHEN val IS NOT NULL THEN 'firing' ELSE 'inactive' END AS state, val AS value
FROM st WHERE (val IS NOT NULL AND coalesce(prev, false) = false) OR (val IS NULL AND prev)
