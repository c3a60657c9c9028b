-- Registry machines matching the list filters, creation range and a reading in the last hour.
SELECT atm_id, name, region, model, manufacturer, status, created_at
FROM atm_registry a
WHERE status IN ('active', 'maintenance') AND region IN ('AIRPORT', 'MALL', 'HOSPITAL')
  AND created_at BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND EXISTS (SELECT 1 FROM telemetry_readings t WHERE t.atm_id = a.atm_id AND t.time BETWEEN TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 1 HOUR AND TIMESTAMPTZ '2026-03-30 18:00:00+00')
