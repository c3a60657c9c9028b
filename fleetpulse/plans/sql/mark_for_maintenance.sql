-- Registry with the listed machines put into maintenance.
SELECT atm_id, name, location_address, region, model, manufacturer,
       CASE WHEN atm_id IN ('ATM-KVO-0000', 'ATM-TRM-0000', 'ATM-ZEL-0000', 'ATM-ABC-9999') THEN 'maintenance' ELSE status END AS status,
       last_error_code, last_error_message, last_error_time, created_at,
       CASE WHEN atm_id IN ('ATM-KVO-0000', 'ATM-TRM-0000', 'ATM-ZEL-0000', 'ATM-ABC-9999') THEN TIMESTAMPTZ '2026-03-30 18:00:00+00' ELSE updated_at END AS updated_at
FROM atm_registry
