-- Active machines whose latest prediction is at least 0.7, top twenty.
WITH lp AS (
    SELECT * FROM prediction_log WHERE scored_at <= TIMESTAMPTZ '2026-03-30 18:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY atm_id ORDER BY scored_at DESC, prediction_id DESC) = 1
),
ch AS (SELECT lp.*, a.name, a.location_address FROM lp JOIN atm_registry a USING (atm_id) WHERE a.status = 'active' AND lp.prediction_available)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY failure_probability DESC, atm_id) AS INTEGER) AS position, atm_id, name, location_address,
           failure_probability, scored_at, (SELECT count(*) FROM ch) AS checked_count
    FROM ch WHERE failure_probability >= 0.7
) AS x WHERE position <= 20
