WITH u(metric, factor, unit) AS (VALUES
  ('k8s_pod_cpu_utilization', 100.0, 'percent'), ('k8s_pod_memory_usage', 1 / 1048576.0, 'mbytes'), ('kafka_producer_byte_rate', 0.001, 'KBs'),
  ('kafka_consumer_fetch_latency_avg', 0.001, 's'), ('k8s_node_condition_ready', 1.0, 'bool_yes_no'), ('span_calls_total', 1.0, 'rpm')),
p AS (SELECT * FROM metric_points WHERE NOT isnan(value)),
l AS (SELECT metric, fingerprint, max(ts_ms) AS ts_ms FROM p GROUP BY ALL)
SELECT metric, fingerprint, ts_ms, max(value) * factor AS value, unit FROM p JOIN l USING (metric, fingerprint, ts_ms) JOIN u USING (metric) GROUP BY metric, fingerprint, ts_ms, factor, unit
