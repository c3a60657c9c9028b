-- The newest fifty alerts at the report time.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY triggered_at DESC, alert_id) AS INTEGER) AS position,
           alert_id, atm_id, severity, rule_type, title, message, triggered_at
    FROM alert_log WHERE triggered_at <= TIMESTAMPTZ '2026-03-30 18:00:00+00'
) AS p WHERE position <= 50
