-- First failing check of each uploaded row.
SELECT line_no AS row_number, reason IS NULL AS valid, reason,
       CASE WHEN atm_id IS NOT NULL THEN upper(regexp_replace(atm_id, '^\s+|\s+$', '', 'g')) END AS normalized_id
FROM (
    SELECT *, CASE
        WHEN atm_id IS NULL OR regexp_replace(atm_id, '^\s+|\s+$', '', 'g') = '' THEN 'empty_id'
        WHEN length(upper(regexp_replace(atm_id, '^\s+|\s+$', '', 'g'))) > 20 THEN 'id_length'
        WHEN NOT regexp_full_match(upper(regexp_replace(atm_id, '^\s+|\s+$', '', 'g')), 'ATM-[A-Za-z0-9]+-[0-9]{3,4}') THEN 'id_pattern'
        WHEN name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = '' OR length(regexp_replace(name, '^\s+|\s+$', '', 'g')) > 100 THEN 'name'
        WHEN status IS NOT NULL AND lower(status) NOT IN ('active', 'inactive', 'maintenance', 'decommissioned') THEN 'status'
    END AS reason
    FROM device_imports
) AS d
