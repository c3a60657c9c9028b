-- Every distinct reading tested against the twelve rules; one row per firing rule.
WITH r AS (SELECT DISTINCT atm_id, time, status, error_code FROM telemetry_readings),
s1 AS (
    SELECT atm_id, time,
           count(*) OVER w24 AS n24,
           count(error_code) OVER w24 AS e24,
           max(CASE WHEN status = 'maintenance' THEN time END)
               OVER (PARTITION BY atm_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_maint
    FROM r
    WINDOW w24 AS (PARTITION BY atm_id ORDER BY epoch_us(time) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
),
s2 AS (
    SELECT *, count(n24) OVER w7 AS k, avg(n24) OVER w7 AS m, stddev_samp(n24) OVER w7 AS sd
    FROM s1
    WINDOW w7 AS (PARTITION BY atm_id ORDER BY epoch_us(time) RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)
),
dri AS (
    SELECT s2.atm_id, s2.time,
           e24 * 100.0 / n24 AS failure_rate_percentage,
           CAST(floor((epoch_us(s2.time) - coalesce(epoch_us(last_maint), epoch_us(a.created_at))) / 86400000000.0) AS INTEGER) AS days_since_maintenance,
           CASE WHEN k >= 2 AND sd > 0 THEN abs(n24 - m) / sd END AS activity_anomaly_score
    FROM s2 LEFT JOIN atm_registry a USING (atm_id)
),
ri AS (
    SELECT t.*, d.failure_rate_percentage, d.days_since_maintenance, d.activity_anomaly_score
    FROM (SELECT DISTINCT time, atm_id, status, uptime_seconds, cash_level_percent, temperature_celsius, cpu_usage_percent, memory_usage_percent, disk_usage_percent, network_status, network_latency_ms, error_code, error_message FROM telemetry_readings) AS t JOIN dri d USING (atm_id, time)
)
SELECT atm_id, time, rule_type, severity, value, CAST(cooldown_minutes AS INTEGER) AS cooldown_minutes FROM (
    SELECT atm_id, time, 'low_cash' AS rule_type, CASE WHEN cash_level_percent < 15 THEN 'high' ELSE 'medium' END AS severity, CAST(cash_level_percent AS DOUBLE) AS value, 720 AS cooldown_minutes FROM ri WHERE cash_level_percent >= 10 AND cash_level_percent < 20
    UNION ALL
    SELECT atm_id, time, 'critical_low_cash' AS rule_type, CASE WHEN cash_level_percent < 5 THEN 'critical' ELSE 'high' END AS severity, CAST(cash_level_percent AS DOUBLE) AS value, 480 AS cooldown_minutes FROM ri WHERE cash_level_percent < 10
    UNION ALL
    SELECT atm_id, time, 'hardware_malfunction' AS rule_type, CASE WHEN error_code IN ('E002', 'E007') THEN 'critical' WHEN error_code IN ('E001', 'E003') THEN 'high' ELSE 'medium' END AS severity, CAST(NULL AS DOUBLE) AS value, 720 AS cooldown_minutes FROM ri WHERE (coalesce(error_code, '') <> '' OR status = 'error')
    UNION ALL
    SELECT atm_id, time, 'network_issues' AS rule_type, 'high' AS severity, CAST(NULL AS DOUBLE) AS value, 240 AS cooldown_minutes FROM ri WHERE network_status = 'disconnected'
    UNION ALL
    SELECT atm_id, time, 'high_transaction_failures' AS rule_type, CASE WHEN failure_rate_percentage > 20 THEN 'critical' WHEN failure_rate_percentage > 15 THEN 'high' ELSE 'medium' END AS severity, CAST(failure_rate_percentage AS DOUBLE) AS value, 180 AS cooldown_minutes FROM ri WHERE failure_rate_percentage > 10
    UNION ALL
    SELECT atm_id, time, 'maintenance_due' AS rule_type, CASE WHEN days_since_maintenance > 120 THEN 'high' ELSE 'medium' END AS severity, CAST(days_since_maintenance AS DOUBLE) AS value, 10080 AS cooldown_minutes FROM ri WHERE days_since_maintenance >= 90
    UNION ALL
    SELECT atm_id, time, 'unusual_activity' AS rule_type, CASE WHEN activity_anomaly_score > 3.5 THEN 'high' ELSE 'medium' END AS severity, CAST(activity_anomaly_score AS DOUBLE) AS value, 360 AS cooldown_minutes FROM ri WHERE activity_anomaly_score > 2
    UNION ALL
    SELECT atm_id, time, 'high_temperature' AS rule_type, CASE WHEN temperature_celsius > 40 THEN 'critical' ELSE 'high' END AS severity, CAST(temperature_celsius AS DOUBLE) AS value, 360 AS cooldown_minutes FROM ri WHERE temperature_celsius > 38
    UNION ALL
    SELECT atm_id, time, 'low_temperature' AS rule_type, CASE WHEN temperature_celsius < 0 THEN 'critical' ELSE 'high' END AS severity, CAST(temperature_celsius AS DOUBLE) AS value, 360 AS cooldown_minutes FROM ri WHERE temperature_celsius < 2
    UNION ALL
    SELECT atm_id, time, 'high_cpu' AS rule_type, CASE WHEN cpu_usage_percent > 95 THEN 'critical' ELSE 'high' END AS severity, CAST(cpu_usage_percent AS DOUBLE) AS value, 240 AS cooldown_minutes FROM ri WHERE cpu_usage_percent > 85
    UNION ALL
    SELECT atm_id, time, 'high_memory' AS rule_type, CASE WHEN memory_usage_percent > 95 THEN 'critical' WHEN memory_usage_percent > 90 THEN 'high' ELSE 'medium' END AS severity, CAST(memory_usage_percent AS DOUBLE) AS value, 240 AS cooldown_minutes FROM ri WHERE memory_usage_percent > 85
    UNION ALL
    SELECT atm_id, time, 'high_disk_usage' AS rule_type, CASE WHEN disk_usage_percent > 95 THEN 'critical' WHEN disk_usage_percent > 92 THEN 'high' ELSE 'medium' END AS severity, CAST(disk_usage_percent AS DOUBLE) AS value, 480 AS cooldown_minutes FROM ri WHERE disk_usage_percent > 90
) AS c
