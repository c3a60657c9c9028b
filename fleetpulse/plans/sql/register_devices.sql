-- Registry after registering the valid new machines.
WITH v AS (SELECT line_no, len(b) = 0 AS valid, b AS bad_fields,
       CASE WHEN len(b) = 0 THEN upper(regexp_replace(atm_id, '^\s+|\s+$', '', 'g')) END AS atm_id,
       CASE WHEN len(b) = 0 THEN regexp_replace(name, '^\s+|\s+$', '', 'g') END AS name,
       CASE WHEN len(b) = 0 THEN coalesce(lower(status), 'active') END AS status,
       region
FROM (SELECT *, list_filter([
        CASE WHEN atm_id IS NULL OR length(atm_id) > 20 OR regexp_replace(atm_id, '^\s+|\s+$', '', 'g') = '' OR NOT regexp_full_match(atm_id, '[A-Za-z0-9_-]+') THEN 'atm_id' END,
        CASE WHEN length(manufacturer) > 50 THEN 'manufacturer' END,
        CASE WHEN length(model) > 50 THEN 'model' END,
        CASE WHEN name IS NULL OR length(name) > 100 OR regexp_replace(name, '^\s+|\s+$', '', 'g') = '' THEN 'name' END,
        CASE WHEN region IS NULL OR region NOT IN ('AIRPORT', 'SUPERMARKET', 'MALL', 'HOSPITAL', 'UNIVERSITY') THEN 'region' END,
        CASE WHEN status IS NOT NULL AND lower(status) NOT IN ('active', 'inactive', 'maintenance', 'decommissioned') THEN 'status' END
    ], lambda x: x IS NOT NULL) AS b FROM device_imports) AS d),
c AS (
    SELECT v.atm_id, v.name, i.location_address, v.region, i.model, i.manufacturer, v.status, v.line_no
    FROM v JOIN device_imports i USING (line_no)
    WHERE v.valid AND v.atm_id NOT IN (SELECT atm_id FROM atm_registry)
    QUALIFY row_number() OVER (PARTITION BY v.atm_id ORDER BY v.line_no) = 1
)
SELECT atm_id, name, location_address, region, model, manufacturer, status, last_error_code, last_error_message, last_error_time, created_at, updated_at FROM atm_registry
UNION ALL
SELECT atm_id, name, location_address, region, model, manufacturer, status, CAST(NULL AS VARCHAR) AS last_error_code, CAST(NULL AS VARCHAR) AS last_error_message, CAST(NULL AS TIMESTAMPTZ) AS last_error_time, TIMESTAMPTZ '2026-03-30 18:00:00+00' AS created_at, TIMESTAMPTZ '2026-03-30 18:00:00+00' AS updated_at FROM c
