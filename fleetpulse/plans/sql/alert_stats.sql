-- Alert counts by status and severity.
SELECT count(*) AS total_alerts,
       count(*) FILTER (WHERE status = 'active') AS active_alerts,
       count(*) FILTER (WHERE status = 'acknowledged') AS acknowledged_alerts,
       count(*) FILTER (WHERE status = 'resolved') AS resolved_alerts,
       count(*) FILTER (WHERE severity = 'low') AS low_alerts,
       count(*) FILTER (WHERE severity = 'medium') AS medium_alerts,
       count(*) FILTER (WHERE severity = 'high') AS high_alerts,
       count(*) FILTER (WHERE severity = 'critical') AS critical_alerts
FROM alert_log
