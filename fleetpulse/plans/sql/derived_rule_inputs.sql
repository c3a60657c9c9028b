-- Trailing failure rate, days since maintenance and activity anomaly score per reading.
WITH r AS (SELECT DISTINCT atm_id, time, status, error_code FROM telemetry_readings),
s1 AS (
    SELECT atm_id, time,
           count(*) OVER w24 AS n24,
           count(error_code) OVER w24 AS e24,
           max(CASE WHEN status = 'maintenance' THEN time END)
               OVER (PARTITION BY atm_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_maint
    FROM r
    WINDOW w24 AS (PARTITION BY atm_id ORDER BY epoch_us(time) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
),
s2 AS (
    SELECT *, count(n24) OVER w7 AS k, avg(n24) OVER w7 AS m, stddev_samp(n24) OVER w7 AS sd
    FROM s1
    WINDOW w7 AS (PARTITION BY atm_id ORDER BY epoch_us(time) RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)
),
dri AS (
    SELECT s2.atm_id, s2.time,
           e24 * 100.0 / n24 AS failure_rate_percentage,
           CAST(floor((epoch_us(s2.time) - coalesce(epoch_us(last_maint), epoch_us(a.created_at))) / 86400000000.0) AS INTEGER) AS days_since_maintenance,
           CASE WHEN k >= 2 AND sd > 0 THEN abs(n24 - m) / sd END AS activity_anomaly_score
    FROM s2 LEFT JOIN atm_registry a USING (atm_id)
)
SELECT atm_id, time, failure_rate_percentage, days_since_maintenance, activity_anomaly_score FROM dri
