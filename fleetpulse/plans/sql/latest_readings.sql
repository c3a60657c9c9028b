-- Newest reading per machine at the report time.
SELECT time, atm_id, status, uptime_seconds, cash_level_percent, temperature_celsius, cpu_usage_percent, memory_usage_percent, disk_usage_percent, network_status, network_latency_ms, error_code, error_message
FROM (
    SELECT DISTINCT ON (atm_id) *
    FROM telemetry_readings
    WHERE time <= TIMESTAMPTZ '2026-03-30 18:00:00+00'
    ORDER BY atm_id, time DESC
) AS newest
