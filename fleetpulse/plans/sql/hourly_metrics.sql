-- Per UTC hour of the last day: volume, machines, rounded means, problem counts.
WITH r AS (
    SELECT DISTINCT time, atm_id, status, uptime_seconds, cash_level_percent, temperature_celsius, cpu_usage_percent, memory_usage_percent, disk_usage_percent, network_status, network_latency_ms, error_code, error_message FROM telemetry_readings WHERE time BETWEEN TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-03-30 18:00:00+00'
)
SELECT to_timestamp(floor(epoch(time) / 3600) * 3600) AS hour,
       count(*) AS readings,
       count(DISTINCT atm_id) AS active_atms,
       round(avg(cash_level_percent), 1) AS avg_cash_level,
       round(avg(cpu_usage_percent), 1) AS avg_cpu_usage,
       round(avg(memory_usage_percent), 1) AS avg_memory_usage,
       round(avg(temperature_celsius), 1) AS avg_temperature,
       count(error_code) AS error_count,
       count(*) FILTER (WHERE network_status = 'disconnected') AS disconnected_count
FROM r GROUP BY 1
