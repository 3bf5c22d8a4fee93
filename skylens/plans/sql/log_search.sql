SELECT ts_ns, id, severity_text, body, resource['service.name'] AS service FROM logs
WHERE ts_ns BETWEEN 1772496000000000000 AND 1772668800000000000
  AND coalesce(resource['service.name'], '') = 'checkout'
  AND contains(lower(body), 'timeout')
  AND map_contains(attrs_string, 'http.method') AND attrs_string['http.method'] <> 'GET'
ORDER BY ts_ns DESC, id DESC
