-- Per machine and UTC hour: readings over each monitoring threshold.
WITH r AS (SELECT DISTINCT time, atm_id, status, uptime_seconds, cash_level_percent, temperature_celsius, cpu_usage_percent, memory_usage_percent, disk_usage_percent, network_status, network_latency_ms, error_code, error_message FROM telemetry_readings)
SELECT atm_id, to_timestamp(floor(epoch(time) / 3600) * 3600) AS hour,
       count(*) AS readings,
       count(*) FILTER (WHERE cash_level_percent < 15) AS cash_critical,
       count(*) FILTER (WHERE cash_level_percent < 25) AS cash_low,
       count(*) FILTER (WHERE temperature_celsius > 35) AS temp_high,
       count(*) FILTER (WHERE temperature_celsius < 5) AS temp_low,
       count(*) FILTER (WHERE cpu_usage_percent > 80) AS cpu_high,
       count(*) FILTER (WHERE memory_usage_percent > 85) AS memory_high,
       count(*) FILTER (WHERE disk_usage_percent > 90) AS disk_high,
       count(*) FILTER (WHERE network_latency_ms > 5000) AS network_timeout,
       count(*) FILTER (WHERE error_code <> '') AS errors,
       count(*) FILTER (WHERE error_code <> '') > 5 AS error_burst
FROM r GROUP BY 1, 2
