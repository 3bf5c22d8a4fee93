SELECT trace_id, min(ts_ns) AS start_ns, max(ts_ns + duration_ns) AS end_ns,
       count(*) AS num_spans, count(DISTINCT span_id) AS distinct_spans
FROM spans GROUP BY trace_id
