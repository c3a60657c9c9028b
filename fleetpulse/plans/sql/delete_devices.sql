-- Outcome of deleting decommissioned machines.
SELECT a.atm_id,
       CASE WHEN EXISTS (SELECT 1 FROM alert_log l WHERE l.atm_id = a.atm_id) THEN 'blocked' ELSE 'deleted' END AS outcome,
       CASE WHEN EXISTS (SELECT 1 FROM alert_log l WHERE l.atm_id = a.atm_id) THEN 0
            ELSE (SELECT count(*) FROM telemetry_readings t WHERE t.atm_id = a.atm_id) END AS readings_removed
FROM atm_registry a WHERE a.status = 'decommissioned'
