-- Active AIRPORT machines matching 'kvo', first page of ten, with the total.
WITH m AS (
    SELECT atm_id, name, location_address, region, model, manufacturer, status, created_at, updated_at
    FROM atm_registry
    WHERE status = 'active' AND region = 'AIRPORT'
      AND (name ILIKE '%kvo%' OR location_address ILIKE '%kvo%' OR atm_id ILIKE '%kvo%')
)
SELECT m.*, (SELECT count(*) FROM m) AS total FROM m ORDER BY atm_id LIMIT 10
