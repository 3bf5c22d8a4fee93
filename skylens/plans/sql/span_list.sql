SELECT ts_ns, span_id, trace_id, name, duration_ns FROM spans
WHERE service = 'checkout' AND kind = 2 AND starts_with(name, 'GET ')
  AND coalesce(attrs_number['http.status_code'], 0) >= 500
  AND coalesce(attrs_string['user.id'], '') <> 'u-1'
ORDER BY ts_ns DESC, span_id DESC LIMIT 100
