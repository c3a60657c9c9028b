-- Alerts per five-minute window sliding by one minute, severity and rule.
WITH w AS (SELECT severity, rule_type, unnest(range(CAST(floor(epoch_us(triggered_at) / 60e6) AS BIGINT) - 4, CAST(floor(epoch_us(triggered_at) / 60e6) AS BIGINT) + 1)) AS k FROM alert_log)
SELECT make_timestamptz(k * 60000000) AS window_start, make_timestamptz(k * 60000000 + 300000000) AS window_end,
       severity, rule_type, count(*) AS count, count(*) / 300.0 AS rate
FROM w GROUP BY k, severity, rule_type
