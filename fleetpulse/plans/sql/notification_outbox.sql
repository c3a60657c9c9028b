-- Rendered notifications per routed alert and channel.
WITH r AS (SELECT DISTINCT alert_id, channel FROM (
    SELECT a.alert_id, unnest(c.channels) AS channel
    FROM alert_log a JOIN (VALUES
        ('low_cash', ['telegram']), ('critical_low_cash', ['telegram', 'email']),
        ('hardware_malfunction', ['telegram']), ('network_issues', ['telegram']),
        ('high_transaction_failures', ['telegram']), ('maintenance_due', ['telegram', 'email']),
        ('unusual_activity', ['telegram']), ('high_temperature', ['telegram']), ('low_temperature', ['telegram']),
        ('high_cpu', ['telegram']), ('high_memory', ['telegram']), ('high_disk_usage', ['telegram'])
    ) AS c(rule_type, channels) USING (rule_type)
    UNION ALL
    SELECT a.alert_id, 'email' FROM alert_log a
    WHERE a.severity = 'critical' AND a.rule_type IN ('low_cash', 'critical_low_cash', 'hardware_malfunction',
        'network_issues', 'high_transaction_failures', 'maintenance_due', 'unusual_activity', 'high_temperature',
        'low_temperature', 'high_cpu', 'high_memory', 'high_disk_usage')
) AS x),
d AS (
    SELECT r.alert_id, r.channel, a.atm_id, a.title, a.message, upper(a.severity) AS severity_label,
           strftime(a.triggered_at AT TIME ZONE 'UTC', '%B') || ' ' || day(a.triggered_at AT TIME ZONE 'UTC')
             || CASE WHEN day(a.triggered_at AT TIME ZONE 'UTC') IN (1, 21, 31) THEN 'st'
                     WHEN day(a.triggered_at AT TIME ZONE 'UTC') IN (2, 22) THEN 'nd'
                     WHEN day(a.triggered_at AT TIME ZONE 'UTC') IN (3, 23) THEN 'rd' ELSE 'th' END
             || ', ' || strftime(a.triggered_at AT TIME ZONE 'UTC', '%Y %I:%M:%S %p') AS time_text
    FROM r JOIN alert_log a USING (alert_id)
)
SELECT alert_id, channel, severity_label, time_text,
       '[' || severity_label || '] ' || title AS subject,
       title || chr(10) || coalesce(message, '') || chr(10) || 'Machine: ' || atm_id || chr(10)
         || 'Severity: ' || severity_label || chr(10) || 'Time: ' || time_text AS body
FROM d
