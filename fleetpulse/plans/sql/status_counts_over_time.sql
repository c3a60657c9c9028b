-- Machines per status at each hourly tick from their newest reading at that tick.
WITH ticks AS (
    SELECT unnest(range(TIMESTAMPTZ '2026-03-01 01:00:00+00', TIMESTAMPTZ '2026-03-30 18:00:00+00' + INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS tick
), st AS (SELECT unnest(['online', 'offline', 'error', 'maintenance']) AS status),
r AS (SELECT DISTINCT atm_id, time, status FROM telemetry_readings),
s AS (
    SELECT t.tick, (SELECT arg_max(r.status, r.time) FROM r WHERE r.atm_id = m.atm_id AND r.time <= t.tick) AS status
    FROM ticks t, (SELECT DISTINCT atm_id FROM r) AS m
), c AS (SELECT tick, status, count(*) AS n FROM s WHERE status IS NOT NULL GROUP BY tick, status)
SELECT t.tick, st.status, coalesce(c.n, 0) AS machines,
       (SELECT count(*) FROM s WHERE s.tick = t.tick AND s.status IS NOT NULL) AS total
FROM ticks t CROSS JOIN st LEFT JOIN c ON c.tick = t.tick AND c.status = st.status
