-- Per id region: registry statuses and the active percentage, largest first.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, region) AS INTEGER) AS rank, region, count(*) AS total,
       count(*) FILTER (WHERE status = 'active') AS active,
       count(*) FILTER (WHERE status = 'inactive') AS inactive,
       count(*) FILTER (WHERE status = 'maintenance') AS maintenance,
       count(*) FILTER (WHERE status = 'decommissioned') AS decommissioned,
       round(CAST(count(*) FILTER (WHERE status = 'active') AS DOUBLE) * 100 / count(*), 1) AS active_percentage
FROM (SELECT CASE WHEN position('-' IN a.atm_id) > 0 THEN split_part(a.atm_id, '-', 2) ELSE 'UNKNOWN' END AS region, status FROM atm_registry a) AS d
GROUP BY region
