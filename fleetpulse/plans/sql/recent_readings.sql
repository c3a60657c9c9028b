-- Each machine's newest 100 readings at the report time.
WITH r AS (
    SELECT DISTINCT time, atm_id, status, uptime_seconds, cash_level_percent, temperature_celsius, cpu_usage_percent, memory_usage_percent, disk_usage_percent, network_status, network_latency_ms, error_code, error_message FROM telemetry_readings WHERE time <= TIMESTAMPTZ '2026-03-30 18:00:00+00'
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY atm_id ORDER BY time DESC) AS INTEGER) AS position FROM r
)
SELECT atm_id, position, time, status, cash_level_percent, temperature_celsius, cpu_usage_percent,
       memory_usage_percent, network_status, error_code
FROM ranked WHERE position <= 100
