-- Distinct readings of registered machines.
SELECT DISTINCT time, atm_id, status, uptime_seconds, cash_level_percent, temperature_celsius, cpu_usage_percent, memory_usage_percent, disk_usage_percent, network_status, network_latency_ms, error_code, error_message FROM telemetry_readings WHERE atm_id IN (SELECT atm_id FROM atm_registry)
