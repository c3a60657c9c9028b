-- Registry overview: totals, active and problem machines, rates, regions.
SELECT count(*) AS total_atms,
       count(*) FILTER (WHERE status = 'active') AS active_atms,
       count(*) FILTER (WHERE status IN ('error', 'warning', 'maintenance')) AS atms_with_issues,
       CASE WHEN count(*) > 0 THEN round(CAST(count(*) FILTER (WHERE status = 'active') AS DOUBLE) * 100 / count(*), 1) ELSE 0 END AS operational_rate,
       CASE WHEN count(*) > 0 THEN round(CAST(count(*) FILTER (WHERE status IN ('error', 'warning', 'maintenance')) AS DOUBLE) * 100 / count(*), 1) ELSE 0 END AS issue_rate,
       count(DISTINCT region) FILTER (WHERE region <> '') AS regions_count
FROM atm_registry
