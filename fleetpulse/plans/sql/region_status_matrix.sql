-- Per registry region: totals and watched statuses, largest first.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, region) AS INTEGER) AS rank, region, count(*) AS total,
       count(*) FILTER (WHERE status = 'active') AS active,
       count(*) FILTER (WHERE status = 'warning') AS warning,
       count(*) FILTER (WHERE status = 'error') AS error,
       count(*) FILTER (WHERE status = 'inactive') AS inactive
FROM (SELECT CASE WHEN region IS NULL OR region = '' THEN 'Unknown' ELSE region END AS region, status FROM atm_registry) AS d
GROUP BY region
