-- Registry after importing the uploaded rows.
WITH ok AS (
    SELECT line_no, upper(regexp_replace(atm_id, '^\s+|\s+$', '', 'g')) AS atm_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
           coalesce(regexp_replace(location_address, '^\s+|\s+$', '', 'g'), '') AS location_address,
           CASE WHEN coalesce(region, '') = '' THEN 'DEFAULT' ELSE region END AS region,
           coalesce(regexp_replace(model, '^\s+|\s+$', '', 'g'), '') AS model, coalesce(regexp_replace(manufacturer, '^\s+|\s+$', '', 'g'), '') AS manufacturer,
           coalesce(lower(status), 'active') AS status
    FROM device_imports
    WHERE atm_id IS NOT NULL AND atm_id <> '' AND name IS NOT NULL AND name <> ''
), fresh AS (
    SELECT * FROM ok WHERE atm_id NOT IN (SELECT atm_id FROM atm_registry)
    QUALIFY row_number() OVER (PARTITION BY atm_id ORDER BY line_no) = 1
)
SELECT atm_id, name, location_address, region, model, manufacturer, status, last_error_code, last_error_message, last_error_time, created_at, updated_at FROM atm_registry
UNION ALL
SELECT atm_id, name, location_address, region, model, manufacturer, status, CAST(NULL AS VARCHAR) AS last_error_code, CAST(NULL AS VARCHAR) AS last_error_message, CAST(NULL AS TIMESTAMPTZ) AS last_error_time, TIMESTAMPTZ '2026-03-30 18:00:00+00' AS created_at, TIMESTAMPTZ '2026-03-30 18:00:00+00' AS updated_at FROM fresh
