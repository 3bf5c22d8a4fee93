WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint), fh AS (
  SELECT p.metric, p.fingerprint, p.ts_ms - p.ts_ms % 3600000 AS ts, avg(p.value) AS av, max(p.value) AS mx
  FROM metric_points p WHERE (isfinite(p.value) OR isinf(p.value)) GROUP BY 1, 2, 3
),
h AS (SELECT l.labels['k8s_cluster_name'] AS cl, fh.ts,
             sum(av) FILTER (WHERE fh.metric = 'k8s_node_cpu_utilization') AS cpu,
             sum(av) FILTER (WHERE fh.metric = 'k8s_node_allocatable_cpu') AS cpu_allocatable,
             sum(av) FILTER (WHERE fh.metric = 'k8s_node_memory_usage') AS memory,
             sum(av) FILTER (WHERE fh.metric = 'k8s_node_allocatable_memory') AS memory_allocatable
      FROM fh JOIN labels l USING (fingerprint)
      WHERE l.labels['k8s_cluster_name'] IS NOT NULL
        AND fh.metric IN ('k8s_node_cpu_utilization', 'k8s_node_allocatable_cpu', 'k8s_node_memory_usage', 'k8s_node_allocatable_memory')
      GROUP BY 1, 2)
SELECT cl AS k8s_cluster_name, avg(cpu) AS cpu, avg(cpu_allocatable) AS cpu_allocatable, avg(memory) AS memory, avg(memory_allocatable) AS memory_allocatable
FROM h GROUP BY 1
