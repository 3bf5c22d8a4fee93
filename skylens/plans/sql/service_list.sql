SELECT DISTINCT service FROM spans
WHERE service IS NOT NULL
  AND event_time >= TIMESTAMP '2026-03-14 00:00:00' AND event_time < TIMESTAMP '2026-03-15 00:00:00'
