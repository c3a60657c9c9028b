-- Active machines needing service over the last 30 days.
WITH s AS (
    SELECT atm_id, count(error_code) AS error_count, avg(cpu_usage_percent) AS cpu,
           avg(memory_usage_percent) AS mem, avg(cash_level_percent) AS cash, max(time) AS last_seen
    FROM (SELECT DISTINCT time, atm_id, status, uptime_seconds, cash_level_percent, temperature_celsius, cpu_usage_percent, memory_usage_percent, disk_usage_percent, network_status, network_latency_ms, error_code, error_message FROM telemetry_readings WHERE time BETWEEN TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 30 DAY AND TIMESTAMPTZ '2026-03-30 18:00:00+00') AS r
    GROUP BY atm_id
), c AS (
    SELECT a.atm_id, a.name, a.location_address, s.*,
           CASE WHEN error_count > 5 THEN 'High Error Rate'
                WHEN cpu > 80 THEN 'High CPU Usage'
                WHEN mem > 85 THEN 'High Memory Usage'
                WHEN cash < 20 THEN 'Low Cash Level'
                WHEN last_seen < TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 2 HOUR THEN 'No Recent Data' END AS maintenance_reason
    FROM atm_registry a JOIN s USING (atm_id)
    WHERE a.status = 'active'
)
SELECT atm_id, name, location_address, maintenance_reason,
       CAST(CASE maintenance_reason WHEN 'High Error Rate' THEN 1 WHEN 'No Recent Data' THEN 2
            WHEN 'High CPU Usage' THEN 3 WHEN 'High Memory Usage' THEN 4 ELSE 5 END AS INTEGER) AS reason_rank,
       CASE WHEN maintenance_reason = 'High Error Rate' AND error_count > 10 THEN 'URGENT'
            WHEN maintenance_reason = 'No Recent Data' THEN 'HIGH'
            WHEN maintenance_reason IN ('High CPU Usage', 'High Memory Usage') THEN 'MEDIUM'
            ELSE 'LOW' END AS priority,
       error_count,
       coalesce(round(cpu, 1), 0) AS avg_cpu, coalesce(round(mem, 1), 0) AS avg_memory,
       coalesce(round(cash, 1), 0) AS avg_cash_level, last_seen
FROM c WHERE maintenance_reason IS NOT NULL
