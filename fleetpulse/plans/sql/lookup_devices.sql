-- Registry rows for the requested ids.
SELECT r.id AS requested_id, a.atm_id IS NOT NULL AS found, a.name, a.location_address, a.region, a.model,
       a.manufacturer, a.status, a.created_at, a.updated_at
FROM (VALUES ('ATM-KVO-0000'), ('ATM-TRM-0000'), ('atm-zel-0000'), ('ATM-ABC-9999')) AS r(id)
LEFT JOIN atm_registry a ON a.atm_id = r.id
