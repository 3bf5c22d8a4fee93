WITH labels AS (SELECT fingerprint, arg_min(labels, (-ts_ms, metric)) AS labels FROM metric_series GROUP BY fingerprint), fh AS (
  SELECT p.metric, p.fingerprint, p.ts_ms - p.ts_ms % 3600000 AS ts, avg(p.value) AS av, max(p.value) AS mx,
         arg_max(p.value, (p.ts_ms, p.value)) AS latest, max(p.ts_ms) AS latest_ts
  FROM metric_points p WHERE (isfinite(p.value) OR isinf(p.value)) GROUP BY 1, 2, 3
),
f AS (SELECT fh.*, l.labels['k8s_persistentvolumeclaim_name'] AS pvc, l.labels['k8s_namespace_name'] AS ns, l.labels['k8s_cluster_name'] AS cl
      FROM fh JOIN labels l USING (fingerprint) WHERE l.labels['k8s_persistentvolumeclaim_name'] IS NOT NULL
        AND fh.metric IN ('k8s_volume_available', 'k8s_volume_capacity', 'k8s_volume_inodes', 'k8s_volume_inodes_free', 'k8s_volume_inodes_used')),
h AS (SELECT pvc, ns, cl, ts, metric, sum(av) AS v FROM f GROUP BY ALL),
z AS (SELECT pvc, ns, cl, metric, arg_max(v, ts) AS v FROM h GROUP BY ALL)
SELECT pvc AS k8s_persistentvolumeclaim_name, ns AS k8s_namespace_name, cl AS k8s_cluster_name,
       max(v) FILTER (WHERE metric = 'k8s_volume_available') AS available,
       max(v) FILTER (WHERE metric = 'k8s_volume_capacity') AS capacity,
       max(v) FILTER (WHERE metric = 'k8s_volume_capacity') - max(v) FILTER (WHERE metric = 'k8s_volume_available') AS used,
       max(v) FILTER (WHERE metric = 'k8s_volume_inodes') AS inodes,
       max(v) FILTER (WHERE metric = 'k8s_volume_inodes_free') AS inodes_free,
       max(v) FILTER (WHERE metric = 'k8s_volume_inodes_used') AS inodes_used
FROM z GROUP BY 1, 2, 3
