WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint), fh AS (
  SELECT p.metric, p.fingerprint, p.ts_ms - p.ts_ms % 3600000 AS ts, avg(p.value) AS av, max(p.value) AS mx,
         arg_max(p.value, (p.ts_ms, p.value)) AS latest, max(p.ts_ms) AS latest_ts
  FROM metric_points p WHERE (isfinite(p.value) OR isinf(p.value)) GROUP BY 1, 2, 3
),
f AS (SELECT fh.*, l.labels['k8s_daemonset_name'] AS e, l.labels['k8s_namespace_name'] AS ns, l.labels['k8s_cluster_name'] AS cl, l.labels['k8s_pod_uid'] AS pod
      FROM fh JOIN labels l USING (fingerprint) WHERE l.labels['k8s_daemonset_name'] IS NOT NULL AND fh.metric IN ('k8s_pod_cpu_utilization', 'k8s_pod_memory_usage', 'k8s_container_restarts', 'k8s_daemonset_desired_scheduled_nodes', 'k8s_daemonset_current_scheduled_nodes')),
ents AS (SELECT DISTINCT e, ns, cl FROM f),
h AS (SELECT e, ns, cl, ts, sum(av) FILTER (WHERE metric = 'k8s_pod_cpu_utilization') AS cpu,
             sum(av) FILTER (WHERE metric = 'k8s_pod_memory_usage') AS memory FROM f GROUP BY ALL),
u AS (SELECT e, ns, cl, avg(cpu) AS cpu, avg(memory) AS memory FROM h GROUP BY ALL),
pr AS (SELECT e, ns, cl, pod, arg_max(latest, (latest_ts, latest)) AS r FROM f WHERE metric = 'k8s_container_restarts' AND pod IS NOT NULL GROUP BY ALL),
rs AS (SELECT e, ns, cl, sum(r) AS restarts FROM pr GROUP BY ALL)
SELECT e.e AS k8s_daemonset_name, e.ns AS k8s_namespace_name, e.cl AS k8s_cluster_name, u.cpu, u.memory, rs.restarts,
       (SELECT arg_max(latest, (latest_ts, latest)) FROM f f2 WHERE f2.metric = 'k8s_daemonset_desired_scheduled_nodes' AND f2.e IS NOT DISTINCT FROM e.e AND f2.ns IS NOT DISTINCT FROM e.ns AND f2.cl IS NOT DISTINCT FROM e.cl) AS desired_nodes,
       (SELECT arg_max(latest, (latest_ts, latest)) FROM f f2 WHERE f2.metric = 'k8s_daemonset_current_scheduled_nodes' AND f2.e IS NOT DISTINCT FROM e.e AND f2.ns IS NOT DISTINCT FROM e.ns AND f2.cl IS NOT DISTINCT FROM e.cl) AS current_nodes
FROM ents e
LEFT JOIN u ON u.e IS NOT DISTINCT FROM e.e AND u.ns IS NOT DISTINCT FROM e.ns AND u.cl IS NOT DISTINCT FROM e.cl
LEFT JOIN rs ON rs.e IS NOT DISTINCT FROM e.e AND rs.ns IS NOT DISTINCT FROM e.ns AND rs.cl IS NOT DISTINCT FROM e.cl
