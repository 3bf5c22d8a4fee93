WITH e AS (
  SELECT s.service, ev.attrs['exception.type'] AS type, ev.attrs['exception.message'] AS message
  FROM spans s, unnest(s.events) AS u(ev) WHERE ev.name = 'exception'
)
SELECT count(*) AS n_groups FROM (SELECT DISTINCT service, type, message FROM e
  WHERE coalesce(lower(service) LIKE '%pay%', false) OR coalesce(lower(type) LIKE '%timeout%', false))
