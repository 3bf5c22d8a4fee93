WITH e AS (
  SELECT s.service, ev.attrs['exception.type'] AS type, ev.attrs['exception.message'] AS message, ev.ts_ns,
         s.trace_id, s.span_id, ev.attrs['exception.stacktrace'] AS stacktrace
  FROM spans s, unnest(s.events) AS u(ev) WHERE ev.name = 'exception'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY service, type, message ORDER BY ts_ns DESC, trace_id ASC, span_id ASC) AS rn FROM e
)
SELECT service, type, message, ts_ns, trace_id, span_id, stacktrace FROM r WHERE rn = 1
