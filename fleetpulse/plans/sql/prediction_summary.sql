-- Summary of the latest prediction per machine.
WITH lp AS (
    SELECT * FROM prediction_log WHERE scored_at <= TIMESTAMPTZ '2026-03-30 18:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY atm_id ORDER BY scored_at DESC, prediction_id DESC) = 1
)
SELECT count(*) AS total, count(*) FILTER (WHERE prediction_available) AS available,
       count(*) FILTER (WHERE NOT prediction_available) AS failed,
       count(*) FILTER (WHERE prediction_available AND failure_probability > 0.7) AS high_risk,
       count(*) FILTER (WHERE prediction_available AND failure_probability > 0.8) AS critical_risk,
       coalesce((SELECT list(atm_id ORDER BY failure_probability DESC, atm_id) FROM (
           SELECT * FROM lp WHERE prediction_available AND failure_probability IS NOT NULL
           ORDER BY failure_probability DESC, atm_id LIMIT 10) AS t), []) AS top_atms
FROM lp
