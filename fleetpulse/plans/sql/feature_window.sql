-- Newest readings of each registered machine in the last day, ranked.
WITH fw AS (
    SELECT atm_id, CAST(row_number() OVER (PARTITION BY atm_id ORDER BY time DESC) AS INTEGER) AS rank,
           time, status, cash_level_percent, temperature_celsius, cpu_usage_percent, memory_usage_percent,
           network_status, network_latency_ms, error_code
    FROM (SELECT DISTINCT atm_id, time, status, cash_level_percent, temperature_celsius, cpu_usage_percent,
                 memory_usage_percent, network_status, network_latency_ms, error_code
          FROM telemetry_readings
          WHERE atm_id IN (SELECT atm_id FROM atm_registry) AND time BETWEEN TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-03-30 18:00:00+00') AS x
    QUALIFY rank <= 1000
)
SELECT * FROM fw
