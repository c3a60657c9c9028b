-- Non-decommissioned machines per maker as a share of all registered machines.
SELECT coalesce(manufacturer, 'Unknown') AS manufacturer, count(*) AS count,
       round(CAST(count(*) AS DOUBLE) * 100 / (SELECT count(*) FROM atm_registry), 2) AS percentage
FROM atm_registry
WHERE status IS NOT NULL AND status <> 'decommissioned'
GROUP BY 1
