WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint), fh AS (
  SELECT p.metric, p.fingerprint, p.ts_ms - p.ts_ms % 3600000 AS ts, avg(p.value) AS av, max(p.value) AS mx,
         arg_max(p.value, (p.ts_ms, p.value)) AS latest, max(p.ts_ms) AS latest_ts
  FROM metric_points p WHERE (isfinite(p.value) OR isinf(p.value)) GROUP BY 1, 2, 3
),
f AS (SELECT fh.*, l.labels['k8s_node_name'] AS node, l.labels['k8s_cluster_name'] AS cluster FROM fh JOIN labels l USING (fingerprint)
      WHERE l.labels['k8s_node_name'] IS NOT NULL AND fh.metric IN ('k8s_node_cpu_utilization', 'k8s_node_allocatable_cpu', 'k8s_node_memory_usage',
            'k8s_node_allocatable_memory', 'k8s_node_condition_ready')),
h AS (SELECT node, ts,
             sum(av) FILTER (WHERE metric = 'k8s_node_cpu_utilization') AS cpu,
             sum(av) FILTER (WHERE metric = 'k8s_node_allocatable_cpu') AS cpu_allocatable,
             sum(av) FILTER (WHERE metric = 'k8s_node_memory_usage') AS memory,
             sum(av) FILTER (WHERE metric = 'k8s_node_allocatable_memory') AS memory_allocatable,
             arg_max(latest, (latest_ts, latest)) FILTER (WHERE metric = 'k8s_node_condition_ready') AS ready_h
      FROM f GROUP BY 1, 2),
a AS (SELECT node, max(cluster) AS k8s_cluster_name,
             arg_max(latest, (latest_ts, latest)) FILTER (WHERE metric = 'k8s_node_condition_ready') AS ready FROM f GROUP BY 1)
SELECT h.node AS k8s_node_name, a.k8s_cluster_name, avg(cpu) AS cpu, avg(cpu_allocatable) AS cpu_allocatable, avg(memory) AS memory,
       avg(memory_allocatable) AS memory_allocatable, max(a.ready) AS ready, count(*) FILTER (WHERE ready_h = 0) AS not_ready_hours
FROM h JOIN a USING (node) GROUP BY 1, 2
