-- Per id region: registered machines, those newest-online, and the availability.
SELECT CASE WHEN position('-' IN a.atm_id) > 0 THEN split_part(a.atm_id, '-', 2) ELSE 'UNKNOWN' END AS region, count(*) AS total,
           count(*) FILTER (WHERE l.status = 'online') AS online,
           round(CAST(count(*) FILTER (WHERE l.status = 'online') AS DOUBLE) * 100 / count(*), 1) AS availability
    FROM atm_registry a LEFT JOIN (SELECT DISTINCT ON (atm_id) * FROM telemetry_readings WHERE time <= TIMESTAMPTZ '2026-03-30 18:00:00+00' ORDER BY atm_id, time DESC) AS l USING (atm_id)
    GROUP BY 1
