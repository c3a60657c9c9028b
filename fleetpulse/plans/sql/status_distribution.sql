-- Registered machines per status, title-cased.
SELECT coalesce(upper(substr(status, 1, 1)) || lower(substr(status, 2)), 'Unknown') AS name, count(*) AS value
FROM atm_registry GROUP BY status
