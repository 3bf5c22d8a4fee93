SELECT row_number() OVER (ORDER BY ts_ns DESC, id DESC)::INT AS position, ts_ns, id, body FROM (
  SELECT ts_ns, id, body FROM logs
  WHERE ts_ns < 1772971200000000000 OR (ts_ns = 1772971200000000000 AND id < 'ffffffffffffffff')
  ORDER BY ts_ns DESC, id DESC LIMIT 50)
