-- Alert log with its update log folded in, in seq order.
WITH u AS (SELECT DISTINCT * FROM alert_updates),
f AS (
    SELECT alert_id,
           arg_max(status, seq) FILTER (WHERE status IS NOT NULL) AS s,
           arg_max(user_id, seq) FILTER (WHERE status = 'acknowledged' AND user_id IS NOT NULL) AS ack_by,
           arg_max(time, seq) FILTER (WHERE status = 'acknowledged' AND user_id IS NOT NULL) AS ack_at,
           arg_max(time, seq) FILTER (WHERE status = 'resolved') AS res_at,
           arg_max(resolution_notes, seq) FILTER (WHERE resolution_notes IS NOT NULL AND resolution_notes <> '') AS notes
    FROM u GROUP BY alert_id
)
SELECT a.alert_id, a.rule_type, a.atm_id, a.severity, coalesce(f.s, a.status) AS status, a.triggered_at,
       coalesce(f.ack_at, a.acknowledged_at) AS acknowledged_at, coalesce(f.res_at, a.resolved_at) AS resolved_at,
       coalesce(f.ack_by, a.acknowledged_by) AS acknowledged_by, coalesce(f.notes, a.resolution_notes) AS resolution_notes
FROM alert_log a LEFT JOIN f USING (alert_id)
