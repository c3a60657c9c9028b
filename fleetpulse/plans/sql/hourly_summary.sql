-- One-row digest of the hourly metrics of the last day.
WITH r AS (
    SELECT DISTINCT time, atm_id, status, uptime_seconds, cash_level_percent, temperature_celsius, cpu_usage_percent, memory_usage_percent, disk_usage_percent, network_status, network_latency_ms, error_code, error_message FROM telemetry_readings WHERE time BETWEEN TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-03-30 18:00:00+00'
), h AS (
    SELECT count(DISTINCT atm_id) AS active_atms,
           round(avg(cash_level_percent), 1) AS c, round(avg(cpu_usage_percent), 1) AS p,
           round(avg(memory_usage_percent), 1) AS m, round(avg(temperature_celsius), 1) AS t,
           count(error_code) AS e, count(*) FILTER (WHERE network_status = 'disconnected') AS d
    FROM r GROUP BY floor(epoch(time) / 3600)
)
SELECT count(*) AS data_points,
       coalesce(round(avg(active_atms), 1), 0) AS avg_active_atms,
       coalesce(round(avg(coalesce(c, 0)), 1), 0) AS avg_cash_level,
       coalesce(round(avg(coalesce(p, 0)), 1), 0) AS avg_cpu_usage,
       coalesce(round(avg(coalesce(m, 0)), 1), 0) AS avg_memory_usage,
       coalesce(round(avg(coalesce(t, 0)), 1), 0) AS avg_temperature,
       CAST(coalesce(sum(e), 0) AS BIGINT) AS total_errors,
       CAST(coalesce(sum(d), 0) AS BIGINT) AS total_disconnections
FROM h
