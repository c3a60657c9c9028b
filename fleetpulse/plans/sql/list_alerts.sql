-- Active high-severity alerts, newest first, first page of 100.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY triggered_at DESC, alert_id) AS INTEGER) AS position,
           alert_id, rule_type, atm_id, severity, title, message, status, triggered_at, acknowledged_at, resolved_at
    FROM alert_log WHERE status = 'active' AND severity = 'high'
) AS p WHERE position BETWEEN 1 AND 100
