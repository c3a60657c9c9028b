-- Each registered machine with its newest reading, today's volume and health score.
WITH latest AS (SELECT DISTINCT ON (atm_id) * FROM telemetry_readings WHERE time <= TIMESTAMPTZ '2026-03-30 18:00:00+00' ORDER BY atm_id, time DESC),
td AS (
    SELECT atm_id, count(*) AS n FROM (SELECT DISTINCT atm_id, time FROM telemetry_readings
        WHERE time BETWEEN TIMESTAMPTZ '2026-03-30 00:00:00+00' AND TIMESTAMPTZ '2026-03-30 18:00:00+00') AS x GROUP BY atm_id
), hs AS (SELECT a.atm_id, coalesce(s.n, 0) AS readings,
       CASE WHEN s.n IS NULL THEN 50.0 ELSE least(100.0, greatest(0.0,
            40.0 * s.online + greatest(0.0, 30.0 - 30.0 * s.err)
            + greatest(0.0, 15.0 - 0.75 * greatest(0.0, coalesce(s.cpu, 0) - 80.0))
            + greatest(0.0, 15.0 - 0.75 * greatest(0.0, coalesce(s.mem, 0) - 80.0)))) END AS health_score
FROM atm_registry a LEFT JOIN (
    SELECT atm_id, count(*) AS n,
           CAST(count(*) FILTER (WHERE status = 'online') AS DOUBLE) / count(*) AS online,
           CAST(count(error_code) AS DOUBLE) / count(*) AS err,
           avg(cpu_usage_percent) AS cpu, avg(memory_usage_percent) AS mem
    FROM (SELECT DISTINCT time, atm_id, status, uptime_seconds, cash_level_percent, temperature_celsius, cpu_usage_percent, memory_usage_percent, disk_usage_percent, network_status, network_latency_ms, error_code, error_message FROM telemetry_readings WHERE time BETWEEN TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-03-30 18:00:00+00') AS r
    GROUP BY atm_id
) AS s USING (atm_id))
SELECT a.atm_id, a.name, a.region, a.status, l.time AS last_seen, l.status AS latest_status,
       l.cash_level_percent AS latest_cash_level, l.temperature_celsius AS latest_temperature,
       l.error_code AS latest_error_code, coalesce(td.n, 0) AS readings_today, hs.health_score
FROM atm_registry a
LEFT JOIN latest l USING (atm_id)
LEFT JOIN td USING (atm_id)
LEFT JOIN hs USING (atm_id)
