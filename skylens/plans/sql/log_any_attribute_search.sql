SELECT id, ts_ns FROM logs
WHERE list_contains(map_values(attrs_string), 'GET') AND map_contains(attrs_string, 'thread.name')
  AND NOT map_contains(attrs_number, 'retry.count')
