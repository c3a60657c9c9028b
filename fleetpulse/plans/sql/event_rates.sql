-- Readings per five-minute window sliding by one minute, machine and status.
WITH r AS (SELECT DISTINCT atm_id, time, status FROM telemetry_readings),
w AS (SELECT atm_id, status, unnest(range(CAST(floor(epoch_us(time) / 60e6) AS BIGINT) - 4, CAST(floor(epoch_us(time) / 60e6) AS BIGINT) + 1)) AS k FROM r)
SELECT make_timestamptz(k * 60000000) AS window_start, make_timestamptz(k * 60000000 + 300000000) AS window_end,
       atm_id, status, count(*) AS count, count(*) / 300.0 AS rate
FROM w GROUP BY k, atm_id, status
