-- Failure label of every non-maintenance reading (four hours after a maintenance visit).
WITH r AS (SELECT DISTINCT atm_id, time, status, error_code FROM telemetry_readings),
lab AS (
    SELECT r.atm_id, r.time,
           CAST((coalesce(r.status = 'error' AND r.error_code IN ('E002', 'E004', 'E005', 'E007', 'E010'), false)
                 OR EXISTS (SELECT 1 FROM r m WHERE m.atm_id = r.atm_id AND m.status = 'maintenance' AND m.time <= r.time AND r.time <= m.time + INTERVAL 4 HOUR)) AS INTEGER) AS label
    FROM r WHERE r.status <> 'maintenance'
)
SELECT atm_id, time, label FROM lab
