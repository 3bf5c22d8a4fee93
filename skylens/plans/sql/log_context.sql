WITH a AS (SELECT ts_ns, id, resource_fingerprint FROM logs WHERE severity_number = 21 ORDER BY ts_ns DESC, id DESC LIMIT 1),
c AS (SELECT DISTINCT ON (l.id) l.ts_ns, l.id, l.body FROM logs l JOIN a ON l.resource_fingerprint = a.resource_fingerprint),
r AS (SELECT c.*, row_number() OVER (ORDER BY c.ts_ns, c.id) AS rn FROM c),
ar AS (SELECT r.rn FROM r JOIN a ON r.ts_ns = a.ts_ns AND r.id = a.id)
SELECT (r.rn - ar.rn)::INT AS position, r.ts_ns, r.id, r.body FROM r, ar WHERE abs(r.rn - ar.rn) <= 10
