-- Logged predictions against what happened in the next four hours, per model version and hour.
WITH failures AS (
    SELECT DISTINCT atm_id, time FROM telemetry_readings
    WHERE status = 'maintenance' OR (status = 'error' AND error_code IN ('E002', 'E004', 'E005', 'E007', 'E010'))
),
checked AS (
    SELECT model_version, date_trunc('hour', scored_at) AS hour, failure_probability > 0.5 AS said,
           EXISTS (SELECT 1 FROM failures f WHERE f.atm_id = p.atm_id AND f.time > p.scored_at
                   AND f.time <= p.scored_at + INTERVAL 4 HOUR) AS fails
    FROM prediction_log p
    WHERE prediction_available AND failure_probability IS NOT NULL AND NOT isnan(failure_probability)
      AND scored_at + INTERVAL 4 HOUR <= (SELECT max(time) FROM telemetry_readings)
),
counts AS (
    SELECT model_version, hour, count(*) AS predictions, count(*) FILTER (WHERE said AND fails) AS tp,
           count(*) FILTER (WHERE said AND NOT fails) AS fp, count(*) FILTER (WHERE NOT said AND fails) AS fn,
           count(*) FILTER (WHERE NOT said AND NOT fails) AS tn
    FROM checked GROUP BY ALL
)
SELECT *, (tp + tn) / predictions AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, (tp + tn) / predictions < 0.8 AS retrain
FROM counts
