-- Outages and availability by site type, manufacturer and model, from whole outage episodes.
WITH r AS (SELECT DISTINCT atm_id, time, status FROM telemetry_readings),
s AS (
    SELECT *, sum(CASE WHEN status = 'online' THEN 1 ELSE 0 END) OVER (PARTITION BY atm_id ORDER BY time) AS run,
           lead(time) OVER (PARTITION BY atm_id ORDER BY time) AS until
    FROM r
),
outage AS (
    SELECT atm_id, run, epoch_us(coalesce(max(until), max(time))) - epoch_us(min(time)) AS micros
    FROM s WHERE status <> 'online' GROUP BY atm_id, run
),
o AS (SELECT atm_id, count(*) AS outages, sum(micros) AS down FROM outage GROUP BY atm_id),
k AS (SELECT atm_id, epoch_us(max(time)) - epoch_us(min(time)) AS known FROM r GROUP BY atm_id),
d AS (
    SELECT coalesce(nullif(region, ''), 'Unknown') AS region, coalesce(nullif(manufacturer, ''), 'Unknown') AS manufacturer,
           coalesce(nullif(model, ''), 'Unknown') AS model, coalesce(outages, 0) AS outages, coalesce(down, 0) AS down, coalesce(known, 0) AS known
    FROM atm_registry LEFT JOIN o USING (atm_id) LEFT JOIN k USING (atm_id)
)
SELECT CAST(3 - grouping(region) - grouping(manufacturer) - grouping(model) AS INTEGER) AS level, region, manufacturer, model,
       count(*) AS machines, CAST(sum(outages) AS BIGINT) AS outages, sum(down) / 3600e6 AS downtime_hours,
       100 * (sum(known) - sum(down)) / nullif(sum(known), 0) AS availability, sum(down) / 3600e6 / nullif(sum(outages), 0) AS mean_outage_hours
FROM d GROUP BY ROLLUP (region, manufacturer, model)
