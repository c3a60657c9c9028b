-- Fleet risk alerts from the latest available predictions.
WITH lp AS (
    SELECT * FROM prediction_log WHERE scored_at <= TIMESTAMPTZ '2026-03-30 18:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY atm_id ORDER BY scored_at DESC, prediction_id DESC) = 1
),
b AS (
    SELECT *, CASE WHEN failure_probability > 0.8 THEN 'critical' WHEN failure_probability > 0.7 THEN 'high' END AS severity
    FROM lp WHERE prediction_available AND failure_probability IS NOT NULL
)
SELECT severity, count(*) AS count, list(atm_id ORDER BY failure_probability DESC, atm_id)[1:5] AS atms
FROM b WHERE severity IS NOT NULL GROUP BY severity
HAVING severity = 'critical' OR count(*) >= 5
