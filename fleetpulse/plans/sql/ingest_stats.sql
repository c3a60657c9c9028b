-- Volume statistics of the readings store at the report time.
WITH r AS (SELECT DISTINCT atm_id, time FROM telemetry_readings WHERE time <= TIMESTAMPTZ '2026-03-30 18:00:00+00')
SELECT count(*) AS total_records,
       count(DISTINCT atm_id) AS unique_atms,
       min(time) AS oldest_record,
       max(time) AS newest_record,
       count(*) FILTER (WHERE time >= TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 1 HOUR) AS last_hour,
       count(*) FILTER (WHERE time >= TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 24 HOUR) AS last_24h,
       round(count(*) FILTER (WHERE time >= TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 24 HOUR) / 24.0, 2) AS avg_per_hour
FROM r
