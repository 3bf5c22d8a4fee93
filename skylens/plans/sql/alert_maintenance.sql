WITH ev AS (
  SELECT rule_id, unnest(range(1772323200000, 1773532800000, every_s * 1000)) AS t FROM alert_rules
), pairs AS (
  SELECT w.*, unnest(w.rule_ids) AS rule_id FROM maintenance_windows w WHERE len(w.rule_ids) > 0
  UNION ALL
  SELECT w.*, r.rule_id FROM maintenance_windows w, (SELECT DISTINCT rule_id FROM alert_rules) r WHERE len(w.rule_ids) = 0
), fixed AS (
  SELECT window_id, rule_id,
         epoch_ms(strptime(start_local, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AT TIME ZONE timezone) AS s,
         epoch_ms(strptime(end_local, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AT TIME ZONE timezone) AS e
  FROM pairs WHERE recurrence IS NULL AND start_local IS NOT NULL
), days AS (
  SELECT p.window_id, p.rule_id, p.timezone, p.recurrence,
         strptime(p.recurrence.start_time, '%Y-%m-%d %H:%M:%S') AS st,
         unnest(range(strptime(p.recurrence.start_time, '%Y-%m-%d %H:%M:%S')::DATE::TIMESTAMP, TIMESTAMP '2026-03-16', INTERVAL 1 DAY)) AS d
  FROM pairs p WHERE p.recurrence IS NOT NULL
), occ AS (
  SELECT window_id, rule_id,
         epoch_ms((d + (st - st::DATE::TIMESTAMP)) AT TIME ZONE timezone) AS s,
         epoch_ms((d + (st - st::DATE::TIMESTAMP)) AT TIME ZONE timezone) + recurrence.duration_s * 1000 AS e
  FROM days
  WHERE (recurrence.end_time IS NULL OR d + (st - st::DATE::TIMESTAMP) <= strptime(recurrence.end_time, '%Y-%m-%d %H:%M:%S'))
    AND CASE recurrence.repeat_type
          WHEN 'daily' THEN true
          WHEN 'weekly' THEN CASE WHEN len(recurrence.repeat_on) > 0 THEN list_contains(list_transform(recurrence.repeat_on, lambda x: lower(x)), lower(dayname(d)))
                                  ELSE dayname(d) = dayname(st) END
          WHEN 'monthly' THEN day(d) = day(st)
          ELSE false END
), allw AS (SELECT * FROM fixed UNION ALL SELECT * FROM occ)
SELECT ev.rule_id, a.window_id, count(DISTINCT ev.t) AS skipped
FROM ev JOIN allw a ON a.rule_id = ev.rule_id AND ev.t > a.s AND ev.t < a.e
GROUP BY 1, 2
