-- Runs of three or more consecutive disconnected readings per machine.
WITH r AS (SELECT DISTINCT atm_id, time, network_status FROM telemetry_readings),
f AS (
    SELECT *, coalesce(network_status = 'disconnected', false) AS disc,
           coalesce(lag(network_status = 'disconnected') OVER (PARTITION BY atm_id ORDER BY time), false) AS prev_disc
    FROM r
), s AS (
    SELECT *, sum(CASE WHEN disc AND NOT prev_disc THEN 1 ELSE 0 END)
                  OVER (PARTITION BY atm_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak
    FROM f
)
SELECT atm_id, min(time) AS start_time, max(time) AS end_time, count(*) AS length
FROM s WHERE disc GROUP BY atm_id, streak HAVING count(*) >= 3
