WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint), fh AS (
  SELECT p.metric, p.fingerprint, p.ts_ms - p.ts_ms % 3600000 AS ts, avg(p.value) AS av, max(p.value) AS mx,
         arg_max(p.value, (p.ts_ms, p.value)) AS latest, max(p.ts_ms) AS latest_ts
  FROM metric_points p WHERE (isfinite(p.value) OR isinf(p.value)) GROUP BY 1, 2, 3
),
f AS (SELECT fh.*, l.labels['k8s_namespace_name'] AS ns, l.labels['k8s_pod_uid'] AS pod FROM fh JOIN labels l USING (fingerprint)
      WHERE l.labels['k8s_namespace_name'] IS NOT NULL AND fh.metric IN ('k8s_pod_cpu_utilization', 'k8s_pod_memory_usage', 'k8s_pod_phase')),
h AS (SELECT ns, ts, sum(av) FILTER (WHERE metric = 'k8s_pod_cpu_utilization') AS cpu, sum(av) FILTER (WHERE metric = 'k8s_pod_memory_usage') AS memory
      FROM f GROUP BY 1, 2),
u AS (SELECT ns, avg(cpu) AS cpu, avg(memory) AS memory FROM h GROUP BY 1),
ph AS (SELECT ns, pod, arg_max(latest, (latest_ts, latest)) AS phase FROM f WHERE metric = 'k8s_pod_phase' AND pod IS NOT NULL GROUP BY 1, 2),
c AS (SELECT ns, count(*) FILTER (WHERE phase = 1) AS pending, count(*) FILTER (WHERE phase = 2) AS running,
             count(*) FILTER (WHERE phase = 3) AS succeeded, count(*) FILTER (WHERE phase = 4) AS failed FROM ph GROUP BY 1)
SELECT u.ns AS k8s_namespace_name, u.cpu, u.memory, coalesce(c.pending, 0) AS pending, coalesce(c.running, 0) AS running,
       coalesce(c.succeeded, 0) AS succeeded, coalesce(c.failed, 0) AS failed
FROM u LEFT JOIN c USING (ns)
