-- Per machine over the last day: availability, means, error share, volume.
WITH r AS (
    SELECT DISTINCT time, atm_id, status, uptime_seconds, cash_level_percent, temperature_celsius, cpu_usage_percent, memory_usage_percent, disk_usage_percent, network_status, network_latency_ms, error_code, error_message FROM telemetry_readings WHERE time BETWEEN TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-03-30 18:00:00+00'
)
SELECT atm_id,
       count(*) AS transaction_count,
       round(CAST(count(*) FILTER (WHERE status = 'online') AS DOUBLE) * 100 / count(*), 2) AS uptime_percentage,
       round(avg(temperature_celsius), 1) AS avg_temperature,
       round(avg(cpu_usage_percent), 1) AS avg_cpu_usage,
       round(avg(memory_usage_percent), 1) AS avg_memory_usage,
       round(CAST(count(*) FILTER (WHERE error_code <> '') AS DOUBLE) * 100 / count(*), 2) AS error_rate
FROM r GROUP BY atm_id
