WITH e AS (
  SELECT s.service, ev.attrs['exception.type'] AS type, ev.attrs['exception.message'] AS message, ev.ts_ns
  FROM spans s, unnest(s.events) AS u(ev) WHERE ev.name = 'exception'
), f AS (
  SELECT * FROM e WHERE coalesce(lower(service) LIKE '%pay%', false) OR coalesce(lower(type) LIKE '%timeout%', false)
), g AS (
  SELECT service, type, message, count(*) AS count, min(ts_ns) AS first_seen_ns, max(ts_ns) AS last_seen_ns
  FROM f GROUP BY service, type, message
)
SELECT *, (SELECT count(*) FROM g) AS n_groups FROM g
