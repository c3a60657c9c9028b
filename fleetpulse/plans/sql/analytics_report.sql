-- The analytics page as one nested row.
WITH ov AS (SELECT count(*) AS total_atms,
       count(*) FILTER (WHERE status = 'active') AS active_atms,
       count(*) FILTER (WHERE status IN ('error', 'warning', 'maintenance')) AS atms_with_issues,
       CASE WHEN count(*) > 0 THEN round(CAST(count(*) FILTER (WHERE status = 'active') AS DOUBLE) * 100 / count(*), 1) ELSE 0 END AS operational_rate,
       CASE WHEN count(*) > 0 THEN round(CAST(count(*) FILTER (WHERE status IN ('error', 'warning', 'maintenance')) AS DOUBLE) * 100 / count(*), 1) ELSE 0 END AS issue_rate,
       count(DISTINCT region) FILTER (WHERE region <> '') AS regions_count
FROM atm_registry),
cash AS (SELECT b.i, b.name, count(l.atm_id) AS value
FROM (VALUES (0, '< 20%', -1e308, 20), (1, '20% - 50%', 20, 50), (2, '50% - 80%', 50, 80), (3, '> 80%', 80, 1e308)) AS b(i, name, lo, hi)
LEFT JOIN (SELECT DISTINCT ON (atm_id) * FROM telemetry_readings WHERE time <= TIMESTAMPTZ '2026-03-30 18:00:00+00' ORDER BY atm_id, time DESC) AS l
  ON l.cash_level_percent >= b.lo AND (l.cash_level_percent < b.hi OR (b.i = 3 AND l.cash_level_percent >= 80))
GROUP BY b.i, b.name),
st AS (SELECT coalesce(upper(substr(status, 1, 1)) || lower(substr(status, 2)), 'Unknown') AS name, count(*) AS value
FROM atm_registry GROUP BY status),
mx AS (SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, region) AS INTEGER) AS rank, region, count(*) AS total,
       count(*) FILTER (WHERE status = 'active') AS active,
       count(*) FILTER (WHERE status = 'warning') AS warning,
       count(*) FILTER (WHERE status = 'error') AS error,
       count(*) FILTER (WHERE status = 'inactive') AS inactive
FROM (SELECT CASE WHEN region IS NULL OR region = '' THEN 'Unknown' ELSE region END AS region, status FROM atm_registry) AS d
GROUP BY region),
wk AS (WITH days AS (
    SELECT CAST(i AS INTEGER) AS day_index, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][i] AS day FROM range(1, 8) AS t(i)
), r AS (
    SELECT isodow(time AT TIME ZONE 'UTC') AS d, count(*) AS n
    FROM (SELECT DISTINCT atm_id, time FROM telemetry_readings WHERE time > TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 7 DAY AND time <= TIMESTAMPTZ '2026-03-30 18:00:00+00') AS x
    GROUP BY 1
), a AS (
    SELECT isodow(triggered_at AT TIME ZONE 'UTC') AS d, count(*) AS n
    FROM alert_log WHERE triggered_at > TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 7 DAY AND triggered_at <= TIMESTAMPTZ '2026-03-30 18:00:00+00'
    GROUP BY 1
)
SELECT day_index, day, coalesce(r.n, 0) AS transactions, coalesce(a.n, 0) AS errors
FROM days LEFT JOIN r ON r.d = day_index LEFT JOIN a ON a.d = day_index)
SELECT (SELECT {'total_atms': total_atms, 'active_atms': active_atms, 'atms_with_issues': atms_with_issues,
                 'operational_rate': operational_rate, 'issue_rate': issue_rate, 'regions_count': regions_count} FROM ov) AS overview,
       (SELECT list({'name': name, 'value': value} ORDER BY i) FROM cash) AS cash_levels,
       coalesce((SELECT list({'name': name, 'value': value} ORDER BY name) FROM st), []) AS status_distribution,
       coalesce((SELECT list({'region': region, 'total': total, 'active': active, 'warning': warning, 'error': error, 'inactive': inactive} ORDER BY rank) FROM mx), []) AS location_analytics,
       (SELECT list({'day': day, 'transactions': transactions, 'errors': errors} ORDER BY day_index) FROM wk) AS trends
