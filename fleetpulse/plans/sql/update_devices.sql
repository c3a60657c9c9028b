-- Registry after applying the accepted patches in patch_id order.
WITH ok AS (
    SELECT * FROM device_patches p
    WHERE atm_id IN (SELECT atm_id FROM atm_registry)
      AND NOT (list_contains(set_fields, 'name') AND (name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = '' OR length(name) > 100))
      AND NOT (list_contains(set_fields, 'region') AND (region IS NULL OR region NOT IN ('AIRPORT', 'SUPERMARKET', 'MALL', 'HOSPITAL', 'UNIVERSITY')))
      AND NOT (list_contains(set_fields, 'model') AND coalesce(length(model) > 50, false))
      AND NOT (list_contains(set_fields, 'manufacturer') AND coalesce(length(manufacturer) > 50, false))
      AND NOT (list_contains(set_fields, 'status') AND status IS NOT NULL
               AND lower(status) NOT IN ('active', 'inactive', 'maintenance', 'decommissioned'))
), f AS (
    SELECT atm_id,
           bool_or(list_contains(set_fields, 'name')) AS s_name, arg_max_null(regexp_replace(name, '^\s+|\s+$', '', 'g'), patch_id) FILTER (WHERE list_contains(set_fields, 'name')) AS v_name,
           bool_or(list_contains(set_fields, 'location_address')) AS s_addr, arg_max_null(location_address, patch_id) FILTER (WHERE list_contains(set_fields, 'location_address')) AS v_addr,
           bool_or(list_contains(set_fields, 'region')) AS s_region, arg_max_null(region, patch_id) FILTER (WHERE list_contains(set_fields, 'region')) AS v_region,
           bool_or(list_contains(set_fields, 'model')) AS s_model, arg_max_null(model, patch_id) FILTER (WHERE list_contains(set_fields, 'model')) AS v_model,
           bool_or(list_contains(set_fields, 'manufacturer')) AS s_maker, arg_max_null(manufacturer, patch_id) FILTER (WHERE list_contains(set_fields, 'manufacturer')) AS v_maker,
           bool_or(list_contains(set_fields, 'status')) AS s_status, arg_max_null(lower(status), patch_id) FILTER (WHERE list_contains(set_fields, 'status')) AS v_status,
           arg_max(submitted_at, patch_id) AS upd
    FROM ok GROUP BY atm_id
)
SELECT a.atm_id,
       CASE WHEN s_name THEN v_name ELSE a.name END AS name,
       CASE WHEN s_addr THEN v_addr ELSE a.location_address END AS location_address,
       CASE WHEN s_region THEN v_region ELSE a.region END AS region,
       CASE WHEN s_model THEN v_model ELSE a.model END AS model,
       CASE WHEN s_maker THEN v_maker ELSE a.manufacturer END AS manufacturer,
       CASE WHEN s_status THEN v_status ELSE a.status END AS status,
       a.last_error_code, a.last_error_message, a.last_error_time, a.created_at,
       coalesce(f.upd, a.updated_at) AS updated_at
FROM atm_registry a LEFT JOIN f USING (atm_id)
