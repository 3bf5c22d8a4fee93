WITH e AS (
  SELECT DISTINCT s.service, ev.attrs['exception.type'] AS type, ev.attrs['exception.message'] AS message, ev.ts_ns,
         s.trace_id, s.span_id
  FROM spans s, unnest(s.events) AS u(ev) WHERE ev.name = 'exception'
)
SELECT trace_id, span_id, ts_ns,
       lag(span_id) OVER w AS prev_span_id, lag(ts_ns) OVER w AS prev_ts_ns,
       lead(span_id) OVER w AS next_span_id, lead(ts_ns) OVER w AS next_ts_ns
FROM e WINDOW w AS (PARTITION BY service, type, message ORDER BY ts_ns, trace_id, span_id)
