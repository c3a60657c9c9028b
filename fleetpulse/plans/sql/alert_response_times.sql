-- Minutes from alert to acknowledgement and resolution, per rule and severity, after all updates.
WITH u AS (SELECT DISTINCT * FROM alert_updates),
f AS (
    SELECT alert_id, arg_max(status, seq) FILTER (WHERE status IS NOT NULL) AS status,
           arg_max(time, seq) FILTER (WHERE status = 'acknowledged' AND user_id IS NOT NULL) AS ack_at,
           arg_max(time, seq) FILTER (WHERE status = 'resolved') AS resolved_at
    FROM u GROUP BY alert_id
),
t AS (
    SELECT rule_type, severity, coalesce(f.status, a.status) AS status,
           (epoch_us(coalesce(f.ack_at, a.acknowledged_at)) - epoch_us(triggered_at)) / 60e6 AS ack,
           (epoch_us(coalesce(f.resolved_at, a.resolved_at)) - epoch_us(triggered_at)) / 60e6 AS res
    FROM alert_log a LEFT JOIN f USING (alert_id)
)
SELECT rule_type, severity, count(*) AS alerts, count(*) FILTER (WHERE status IS DISTINCT FROM 'resolved') AS open_alerts,
       count(*) FILTER (WHERE ack >= 0) AS acknowledged, count(*) FILTER (WHERE res >= 0) AS resolved,
       quantile_cont(ack, 0.5) FILTER (WHERE ack >= 0) AS ack_p50, quantile_cont(ack, 0.95) FILTER (WHERE ack >= 0) AS ack_p95,
       quantile_cont(res, 0.5) FILTER (WHERE res >= 0) AS resolve_p50, quantile_cont(res, 0.95) FILTER (WHERE res >= 0) AS resolve_p95
FROM t GROUP BY ALL
