-- Class balance of the training samples.
WITH d AS (SELECT DISTINCT atm_id, time, status, cash_level_percent, temperature_celsius, cpu_usage_percent,
                  memory_usage_percent, network_status, network_latency_ms, error_code FROM telemetry_readings),
firsts AS (SELECT atm_id, min(time) AS first_time FROM d GROUP BY atm_id),

lab AS (
    SELECT r.atm_id, r.time,
           CAST((coalesce(r.status = 'error' AND r.error_code IN ('E002', 'E004', 'E005', 'E007', 'E010'), false)
                 OR EXISTS (SELECT 1 FROM d m WHERE m.atm_id = r.atm_id AND m.status = 'maintenance' AND m.time - INTERVAL 4 HOUR <= r.time AND r.time <= m.time)) AS INTEGER) AS label
    FROM d r WHERE r.status <> 'maintenance'
),
hist AS (
    SELECT t.atm_id, t.time,
       CAST(CASE WHEN count(hh.status) FILTER (WHERE hh.time IS NOT NULL) > 0 THEN CAST(count(*) FILTER (WHERE hh.time IS NOT NULL AND hh.status IS NOT NULL AND hh.status = 'online') AS DOUBLE) / count(hh.status) FILTER (WHERE hh.time IS NOT NULL) ELSE 1.0 END AS DOUBLE) AS online_ratio_24h,
       CAST(CASE WHEN count(hh.status) FILTER (WHERE hh.time IS NOT NULL) > 0 THEN CAST(count(*) FILTER (WHERE hh.time IS NOT NULL AND hh.status IS NOT NULL AND hh.status = 'error') AS DOUBLE) / count(hh.status) FILTER (WHERE hh.time IS NOT NULL) ELSE 0.0 END AS DOUBLE) AS error_ratio_24h,
       CAST(CASE WHEN count(hh.status) FILTER (WHERE hh.time IS NOT NULL) > 0 THEN CAST(count(*) FILTER (WHERE hh.time IS NOT NULL AND hh.status IS NOT NULL AND hh.status = 'offline') AS DOUBLE) / count(hh.status) FILTER (WHERE hh.time IS NOT NULL) ELSE 0.0 END AS DOUBLE) AS offline_ratio_24h,
       CAST(CASE WHEN count(hh.status) FILTER (WHERE hh.time IS NOT NULL) > 0 THEN CAST(count(*) FILTER (WHERE hh.time IS NOT NULL AND hh.status IS NOT NULL AND hh.status = 'maintenance') AS DOUBLE) / count(hh.status) FILTER (WHERE hh.time IS NOT NULL) ELSE 0.0 END AS DOUBLE) AS maintenance_ratio_24h,
       CAST(coalesce(avg(hh.cash_level_percent) FILTER (WHERE hh.time IS NOT NULL), 50.0) AS DOUBLE) AS cash_level_mean,
       CAST(coalesce(min(hh.cash_level_percent) FILTER (WHERE hh.time IS NOT NULL), 50.0) AS DOUBLE) AS cash_level_min,
       CAST(coalesce(stddev_samp(hh.cash_level_percent) FILTER (WHERE hh.time IS NOT NULL), 0.0) AS DOUBLE) AS cash_level_std,
       CAST(CASE WHEN count(hh.cash_level_percent) FILTER (WHERE hh.time IS NOT NULL) > 0 THEN CAST(count(*) FILTER (WHERE hh.time IS NOT NULL AND hh.cash_level_percent IS NOT NULL AND hh.cash_level_percent < 20) AS DOUBLE) / count(hh.cash_level_percent) FILTER (WHERE hh.time IS NOT NULL) ELSE 0.0 END AS DOUBLE) AS low_cash_frequency,
       CAST(coalesce(avg(hh.temperature_celsius) FILTER (WHERE hh.time IS NOT NULL), 22.0) AS DOUBLE) AS temperature_mean,
       CAST(coalesce(max(hh.temperature_celsius) FILTER (WHERE hh.time IS NOT NULL), 22.0) AS DOUBLE) AS temperature_max,
       CAST(coalesce(stddev_samp(hh.temperature_celsius) FILTER (WHERE hh.time IS NOT NULL), 0.0) AS DOUBLE) AS temperature_std,
       CAST(CASE WHEN count(hh.temperature_celsius) FILTER (WHERE hh.time IS NOT NULL) > 0 THEN CAST(count(*) FILTER (WHERE hh.time IS NOT NULL AND hh.temperature_celsius IS NOT NULL AND (hh.temperature_celsius > 35 OR hh.temperature_celsius < 5)) AS DOUBLE) / count(hh.temperature_celsius) FILTER (WHERE hh.time IS NOT NULL) ELSE 0.0 END AS DOUBLE) AS extreme_temp_frequency,
       CAST(coalesce(avg(hh.cpu_usage_percent) FILTER (WHERE hh.time IS NOT NULL), 30.0) AS DOUBLE) AS cpu_usage_mean,
       CAST(coalesce(max(hh.cpu_usage_percent) FILTER (WHERE hh.time IS NOT NULL), 30.0) AS DOUBLE) AS cpu_usage_max,
       CAST(CASE WHEN count(hh.cpu_usage_percent) FILTER (WHERE hh.time IS NOT NULL) > 0 THEN CAST(count(*) FILTER (WHERE hh.time IS NOT NULL AND hh.cpu_usage_percent IS NOT NULL AND hh.cpu_usage_percent > 80) AS DOUBLE) / count(hh.cpu_usage_percent) FILTER (WHERE hh.time IS NOT NULL) ELSE 0.0 END AS DOUBLE) AS high_cpu_frequency,
       CAST(coalesce(avg(hh.memory_usage_percent) FILTER (WHERE hh.time IS NOT NULL), 50.0) AS DOUBLE) AS memory_usage_mean,
       CAST(coalesce(max(hh.memory_usage_percent) FILTER (WHERE hh.time IS NOT NULL), 50.0) AS DOUBLE) AS memory_usage_max,
       CAST(CASE WHEN count(hh.memory_usage_percent) FILTER (WHERE hh.time IS NOT NULL) > 0 THEN CAST(count(*) FILTER (WHERE hh.time IS NOT NULL AND hh.memory_usage_percent IS NOT NULL AND hh.memory_usage_percent > 85) AS DOUBLE) / count(hh.memory_usage_percent) FILTER (WHERE hh.time IS NOT NULL) ELSE 0.0 END AS DOUBLE) AS high_memory_frequency,
       CAST(CASE WHEN count(hh.network_status) FILTER (WHERE hh.time IS NOT NULL) > 0 THEN CAST(count(*) FILTER (WHERE hh.time IS NOT NULL AND hh.network_status IS NOT NULL AND hh.network_status = 'disconnected') AS DOUBLE) / count(hh.network_status) FILTER (WHERE hh.time IS NOT NULL) ELSE 0.0 END AS DOUBLE) AS network_disconnect_frequency,
       CAST(CASE WHEN count(*) FILTER (WHERE hh.time IS NOT NULL) > 0 THEN CAST(count(hh.error_code) FILTER (WHERE hh.time IS NOT NULL) AS DOUBLE) / count(*) FILTER (WHERE hh.time IS NOT NULL) ELSE 0.0 END AS DOUBLE) AS error_frequency,
       CAST(CASE WHEN count(*) FILTER (WHERE hh.time IS NOT NULL) > 0 THEN CAST(count(*) FILTER (WHERE hh.time IS NOT NULL AND hh.error_code IN ('E002', 'E004', 'E005', 'E007', 'E010')) AS DOUBLE) / count(*) FILTER (WHERE hh.time IS NOT NULL) ELSE 0.0 END AS DOUBLE) AS critical_error_frequency
    FROM d t LEFT JOIN d hh ON hh.atm_id = t.atm_id AND hh.time >= t.time - INTERVAL 24 HOUR AND hh.time < t.time
    GROUP BY t.atm_id, t.time
),
ts AS (
    SELECT t.atm_id, t.time, lab.label, hist.* EXCLUDE (atm_id, time),
       CAST(CASE t.status WHEN 'online' THEN 0.0 WHEN 'offline' THEN 1.0 WHEN 'error' THEN 2.0 WHEN 'maintenance' THEN 3.0 ELSE 0.0 END AS DOUBLE) AS current_status_encoded,
       CAST(coalesce(t.cash_level_percent, 50.0) AS DOUBLE) AS current_cash_level,
       CAST(coalesce(t.temperature_celsius, 22.0) AS DOUBLE) AS current_temperature,
       CAST(coalesce(t.cpu_usage_percent, 30.0) AS DOUBLE) AS current_cpu_usage,
       CAST(coalesce(t.memory_usage_percent, 50.0) AS DOUBLE) AS current_memory_usage,
       CAST(coalesce(t.network_latency_ms / 1000.0, 0.1) AS DOUBLE) AS current_network_latency_sec,
       CAST(CASE WHEN t.error_code IN ('E002', 'E004', 'E005', 'E007', 'E010') THEN 1.0 ELSE 0.0 END AS DOUBLE) AS current_has_critical_error
    FROM d t JOIN lab USING (atm_id, time) JOIN hist USING (atm_id, time) JOIN firsts USING (atm_id)
    WHERE t.status <> 'maintenance' AND t.time > firsts.first_time
),
c AS (SELECT count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM ts)
SELECT positives, negatives,
       CASE WHEN positives + negatives > 0 THEN CAST(positives AS DOUBLE) / (positives + negatives) ELSE 0.0 END AS positive_rate,
       least(0.999, greatest(0.001, CASE WHEN positives + negatives > 0 THEN CAST(positives AS DOUBLE) / (positives + negatives) ELSE 0.0 END)) AS base_score,
       CASE WHEN positives > 0 THEN CAST(negatives AS DOUBLE) / positives ELSE 1.0 END AS pos_weight,
       positives > 0 AND negatives > 0 AS trainable
FROM c
