WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint), fh AS (
  SELECT p.metric, p.fingerprint, p.ts_ms - p.ts_ms % 3600000 AS ts, avg(p.value) AS av, max(p.value) AS mx,
         arg_max(p.value, (p.ts_ms, p.value)) AS latest, max(p.ts_ms) AS latest_ts
  FROM metric_points p WHERE (isfinite(p.value) OR isinf(p.value)) GROUP BY 1, 2, 3
),
f AS (SELECT fh.*, l.labels FROM fh JOIN labels l USING (fingerprint) WHERE l.labels['k8s_pod_uid'] IS NOT NULL),
h AS (SELECT labels['k8s_pod_uid'] AS pod, ts,
             sum(av) FILTER (WHERE metric = 'k8s_pod_cpu_utilization') AS cpu,
             sum(av) FILTER (WHERE metric = 'k8s_pod_memory_usage') AS memory,
             avg(av) FILTER (WHERE metric = 'k8s_pod_cpu_request_utilization') AS cpu_request,
             avg(av) FILTER (WHERE metric = 'k8s_pod_cpu_limit_utilization') AS cpu_limit,
             avg(av) FILTER (WHERE metric = 'k8s_pod_memory_request_utilization') AS memory_request,
             avg(av) FILTER (WHERE metric = 'k8s_pod_memory_limit_utilization') AS memory_limit
      FROM f GROUP BY 1, 2),
lt AS (SELECT labels['k8s_pod_uid'] AS pod,
              arg_max(latest, (latest_ts, latest)) FILTER (WHERE metric = 'k8s_container_restarts') AS restarts,
              arg_max(latest, (latest_ts, latest)) FILTER (WHERE metric = 'k8s_pod_phase') AS phase,
              max(labels['k8s_pod_name']) AS k8s_pod_name, max(labels['k8s_namespace_name']) AS k8s_namespace_name,
              max(labels['k8s_node_name']) AS k8s_node_name
       FROM f WHERE metric IN ('k8s_pod_cpu_utilization', 'k8s_pod_memory_usage', 'k8s_pod_cpu_request_utilization', 'k8s_pod_cpu_limit_utilization',
                               'k8s_pod_memory_request_utilization', 'k8s_pod_memory_limit_utilization', 'k8s_container_restarts', 'k8s_pod_phase')
       GROUP BY 1),
r AS (SELECT pod, avg(cpu) AS cpu, avg(memory) AS memory, avg(cpu_request) AS cpu_request, avg(cpu_limit) AS cpu_limit,
             avg(memory_request) AS memory_request, avg(memory_limit) AS memory_limit FROM h GROUP BY 1)
SELECT lt.pod AS k8s_pod_uid, k8s_pod_name, k8s_namespace_name, k8s_node_name, cpu, memory, cpu_request, cpu_limit, memory_request, memory_limit, restarts, phase
FROM lt LEFT JOIN r USING (pod)
