-- Active machines with no reading in the last ten minutes.
SELECT a.atm_id, a.name,
       (SELECT max(time) FROM telemetry_readings t WHERE t.atm_id = a.atm_id AND t.time <= TIMESTAMPTZ '2026-03-30 18:00:00+00') AS last_seen
FROM atm_registry a
WHERE a.status = 'active'
  AND NOT EXISTS (SELECT 1 FROM telemetry_readings t WHERE t.atm_id = a.atm_id
                  AND t.time BETWEEN TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 10 MINUTE AND TIMESTAMPTZ '2026-03-30 18:00:00+00')
