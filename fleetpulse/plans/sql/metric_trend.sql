-- CPU trend of each machine's newest ten non-NULL values.
WITH base AS (SELECT * FROM telemetry_readings WHERE time <= TIMESTAMPTZ '2026-03-30 18:00:00+00'),
m AS (SELECT DISTINCT atm_id FROM base),
v AS (SELECT DISTINCT atm_id, time, cpu_usage_percent AS v FROM base WHERE cpu_usage_percent IS NOT NULL),
t AS (
    SELECT *, row_number() OVER (PARTITION BY atm_id ORDER BY time DESC) AS rn FROM v QUALIFY rn <= 10
), t2 AS (SELECT *, count(*) OVER (PARTITION BY atm_id) AS c FROM t),
s AS (
    SELECT atm_id, any_value(c) AS c,
           avg(v) FILTER (WHERE rn > c - c // 2) AS first_mean,
           avg(v) FILTER (WHERE rn <= c - c // 2) AS second_mean
    FROM t2 GROUP BY atm_id
)
SELECT m.atm_id,
       CAST(coalesce(c, 0) AS INTEGER) AS value_count,
       CASE WHEN c >= 2 THEN first_mean END AS first_mean,
       CASE WHEN c >= 2 THEN second_mean END AS second_mean,
       CASE WHEN coalesce(c, 0) < 2 THEN 'stable'
            WHEN second_mean > 1.05 * first_mean THEN 'increasing'
            WHEN second_mean < 0.95 * first_mean THEN 'decreasing'
            ELSE 'stable' END AS trend
FROM m LEFT JOIN s USING (atm_id)
