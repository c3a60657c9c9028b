-- Notification channels per alert.
SELECT DISTINCT alert_id, channel FROM (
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
) AS x
