-- Histogram of newest cash levels in four fixed buckets.
SELECT b.name, count(l.atm_id) AS value
FROM (VALUES (0, '< 20%', -1e308, 20), (1, '20% - 50%', 20, 50), (2, '50% - 80%', 50, 80), (3, '> 80%', 80, 1e308)) AS b(i, name, lo, hi)
LEFT JOIN (SELECT DISTINCT ON (atm_id) * FROM telemetry_readings WHERE time <= TIMESTAMPTZ '2026-03-30 18:00:00+00' ORDER BY atm_id, time DESC) AS l
  ON l.cash_level_percent >= b.lo AND (l.cash_level_percent < b.hi OR (b.i = 3 AND l.cash_level_percent >= 80))
GROUP BY b.i, b.name
