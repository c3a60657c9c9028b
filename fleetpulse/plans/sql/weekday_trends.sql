-- Readings and alerts of the last seven days per weekday.
WITH days AS (
    SELECT CAST(i AS INTEGER) AS day_index, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][i] AS day FROM range(1, 8) AS t(i)
), r AS (
    SELECT isodow(time AT TIME ZONE 'UTC') AS d, count(*) AS n
    FROM (SELECT DISTINCT atm_id, time FROM telemetry_readings WHERE time > TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 7 DAY AND time <= TIMESTAMPTZ '2026-03-30 18:00:00+00') AS x
    GROUP BY 1
), a AS (
    SELECT isodow(triggered_at AT TIME ZONE 'UTC') AS d, count(*) AS n
    FROM alert_log WHERE triggered_at > TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 7 DAY AND triggered_at <= TIMESTAMPTZ '2026-03-30 18:00:00+00'
    GROUP BY 1
)
SELECT day_index, day, coalesce(r.n, 0) AS transactions, coalesce(a.n, 0) AS errors
FROM days LEFT JOIN r ON r.d = day_index LEFT JOIN a ON a.d = day_index
