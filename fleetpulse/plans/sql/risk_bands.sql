-- Confidence and risk level of each logged prediction.
SELECT prediction_id, atm_id,
       CASE WHEN prediction_available AND failure_probability IS NOT NULL THEN failure_probability ELSE 0.5 END AS failure_probability,
       CASE WHEN prediction_available AND failure_probability IS NOT NULL THEN least(1.0, greatest(0.0, 2 * abs(failure_probability - 0.5))) ELSE 0.0 END AS confidence,
       CASE WHEN NOT (prediction_available AND failure_probability IS NOT NULL) THEN 'unknown'
            WHEN failure_probability >= 0.8 THEN 'critical' WHEN failure_probability >= 0.6 THEN 'high'
            WHEN failure_probability >= 0.4 THEN 'medium' ELSE 'low' END AS risk_level
FROM prediction_log
