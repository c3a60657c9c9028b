-- Readings with a non-empty error code.
SELECT DISTINCT atm_id, time, 'atm_error' AS event_type, error_code, error_message, status
FROM telemetry_readings
WHERE error_code IS NOT NULL AND error_code <> ''
