-- Dashboard headline over each machine's newest reading, plus today's volume.
SELECT count(*) AS total_atms,
       count(*) FILTER (WHERE status = 'online') AS online_atms,
       count(*) FILTER (WHERE status = 'offline') AS offline_atms,
       count(*) FILTER (WHERE status = 'error') AS error_atms,
       coalesce(round(avg(cash_level_percent), 1), 0) AS avg_cash_level,
       count(error_code) AS critical_alerts,
       (SELECT count(*) FROM (SELECT DISTINCT atm_id, time, error_code FROM telemetry_readings WHERE time BETWEEN TIMESTAMPTZ '2026-03-30 00:00:00+00' AND TIMESTAMPTZ '2026-03-30 18:00:00+00') AS t) AS total_transactions_today
FROM (SELECT DISTINCT ON (atm_id) * FROM telemetry_readings WHERE time <= TIMESTAMPTZ '2026-03-30 18:00:00+00' ORDER BY atm_id, time DESC) AS latest
