WITH u AS (SELECT * FROM (VALUES
  ('ns', 'time', 1e-9), ('us', 'time', 1e-6), ('ms', 'time', 1e-3), ('s', 'time', 1.0), ('m', 'time', 60.0), ('h', 'time', 3600.0),
  ('d', 'time', 86400.0), ('w', 'time', 604800.0),
  ('bytes', 'data', 1.0), ('decbytes', 'data', 1.0), ('kbytes', 'data', 1024.0), ('mbytes', 'data', 1048576.0),
  ('gbytes', 'data', 1073741824.0), ('tbytes', 'data', 1099511627776.0), ('deckbytes', 'data', 1e3), ('decmbytes', 'data', 1e6),
  ('decgbytes', 'data', 1e9), ('dectbytes', 'data', 1e12),
  ('Bps', 'rate', 1.0), ('KBs', 'rate', 1e3), ('MBs', 'rate', 1e6), ('GBs', 'rate', 1e9), ('KiBs', 'rate', 1024.0),
  ('MiBs', 'rate', 1048576.0), ('GiBs', 'rate', 1073741824.0)) u(unit, family, factor))
SELECT r.rule_id, r.target, r.target_unit, r.series_unit,
       CASE WHEN a.family = b.family THEN r.target * a.factor / b.factor ELSE r.target END AS converted
FROM alert_rules r LEFT JOIN u a ON a.unit = r.target_unit LEFT JOIN u b ON b.unit = r.series_unit
