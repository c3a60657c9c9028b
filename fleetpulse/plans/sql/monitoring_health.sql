-- One-row data-flow health check.
WITH rc AS (SELECT count(*) AS n FROM (SELECT DISTINCT atm_id, time FROM telemetry_readings WHERE time BETWEEN TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 5 MINUTE AND TIMESTAMPTZ '2026-03-30 18:00:00+00') AS x),
si AS (SELECT count(*) AS n FROM (SELECT a.atm_id, a.name,
       (SELECT max(time) FROM telemetry_readings t WHERE t.atm_id = a.atm_id AND t.time <= TIMESTAMPTZ '2026-03-30 18:00:00+00') AS last_seen
FROM atm_registry a
WHERE a.status = 'active'
  AND NOT EXISTS (SELECT 1 FROM telemetry_readings t WHERE t.atm_id = a.atm_id
                  AND t.time BETWEEN TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 10 MINUTE AND TIMESTAMPTZ '2026-03-30 18:00:00+00')) AS y),
lp AS (SELECT max(scored_at) AS t FROM prediction_log WHERE scored_at <= TIMESTAMPTZ '2026-03-30 18:00:00+00')
SELECT rc.n AS recent_readings, si.n AS silent_atms, si.n > 10 AS too_many_silent, lp.t AS last_prediction_at,
       coalesce(lp.t > TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 30 MINUTE, false) AS predictions_healthy
FROM rc, si, lp
