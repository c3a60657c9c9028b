-- Registry with each machine's newest notable reading carried in.
WITH r AS (
    SELECT DISTINCT atm_id, time, status, error_code, error_message FROM telemetry_readings
    WHERE time <= TIMESTAMPTZ '2026-03-30 18:00:00+00' AND atm_id IN (SELECT atm_id FROM atm_registry)
), l AS (
    SELECT *, lag(status) OVER (PARTITION BY atm_id ORDER BY time) AS prev FROM r
), n AS (
    SELECT atm_id,
           arg_max_null(status, time) FILTER (WHERE (prev IS NOT NULL AND prev <> status) OR coalesce(error_code, '') <> '') AS ns,
           max(time) FILTER (WHERE (prev IS NOT NULL AND prev <> status) OR coalesce(error_code, '') <> '') AS nt,
           arg_max_null(error_code, time) FILTER (WHERE coalesce(error_code, '') <> '') AS ec,
           arg_max_null(error_message, time) FILTER (WHERE coalesce(error_code, '') <> '') AS em,
           max(time) FILTER (WHERE coalesce(error_code, '') <> '') AS et
    FROM l GROUP BY atm_id
)
SELECT a.atm_id, a.name, a.location_address, a.region, a.model, a.manufacturer,
       coalesce(n.ns, a.status) AS status,
       CASE WHEN n.et IS NOT NULL THEN n.ec ELSE a.last_error_code END AS last_error_code,
       CASE WHEN n.et IS NOT NULL THEN n.em ELSE a.last_error_message END AS last_error_message,
       CASE WHEN n.et IS NOT NULL THEN n.et ELSE a.last_error_time END AS last_error_time,
       a.created_at, coalesce(n.nt, a.updated_at) AS updated_at
FROM atm_registry a LEFT JOIN n USING (atm_id)
