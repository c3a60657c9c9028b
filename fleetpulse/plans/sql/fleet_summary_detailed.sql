-- Detailed dashboard row with problem counts, rates and the regional breakdown.
WITH latest AS (SELECT DISTINCT ON (atm_id) * FROM telemetry_readings WHERE time <= TIMESTAMPTZ '2026-03-30 18:00:00+00' ORDER BY atm_id, time DESC),
t AS (SELECT count(*) AS n, count(error_code) AS failed FROM (SELECT DISTINCT atm_id, time, error_code FROM telemetry_readings WHERE time BETWEEN TIMESTAMPTZ '2026-03-30 00:00:00+00' AND TIMESTAMPTZ '2026-03-30 18:00:00+00') AS x),
ra AS (SELECT CASE WHEN position('-' IN a.atm_id) > 0 THEN split_part(a.atm_id, '-', 2) ELSE 'UNKNOWN' END AS region, count(*) AS total,
           count(*) FILTER (WHERE l.status = 'online') AS online,
           round(CAST(count(*) FILTER (WHERE l.status = 'online') AS DOUBLE) * 100 / count(*), 1) AS availability
    FROM atm_registry a LEFT JOIN (SELECT DISTINCT ON (atm_id) * FROM telemetry_readings WHERE time <= TIMESTAMPTZ '2026-03-30 18:00:00+00' ORDER BY atm_id, time DESC) AS l USING (atm_id)
    GROUP BY 1),
s AS (
    SELECT count(*) AS total_atms,
           count(*) FILTER (WHERE status = 'online') AS online_atms,
           count(*) FILTER (WHERE status = 'offline') AS offline_atms,
           count(*) FILTER (WHERE status = 'error') AS error_atms,
           count(*) FILTER (WHERE status = 'maintenance') AS maintenance_atms,
           coalesce(round(avg(cash_level_percent), 1), 0) AS avg_cash_level,
           count(error_code) AS critical_alerts,
           count(*) FILTER (WHERE cash_level_percent < 20) AS low_cash_atms,
           count(*) FILTER (WHERE temperature_celsius > 35) AS high_temp_atms,
           count(*) FILTER (WHERE cpu_usage_percent > 80) AS high_cpu_atms,
           count(*) FILTER (WHERE network_status = 'disconnected') AS disconnected_atms
    FROM latest
)
SELECT s.*, t.n AS total_transactions_today, t.failed AS failed_transactions_today,
       CASE WHEN total_atms > 0 THEN round(CAST(online_atms AS DOUBLE) * 100 / total_atms, 1) ELSE 0 END AS overall_availability,
       CASE WHEN t.n > 0 THEN round(CAST(t.n - t.failed AS DOUBLE) * 100 / t.n, 1) ELSE 100 END AS transaction_success_rate,
       coalesce((SELECT list({'region': region, 'total': total, 'online': online, 'availability': availability} ORDER BY region) FROM ra), []) AS regional_breakdown
FROM s, t
