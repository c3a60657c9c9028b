-- The last day's readings classified into feed events, newest twenty.
WITH r AS (
    SELECT DISTINCT atm_id, time, status, error_code, error_message, cash_level_percent
    FROM telemetry_readings
    WHERE time BETWEEN TIMESTAMPTZ '2026-03-30 18:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-03-30 18:00:00+00'
), l AS (
    SELECT *, lag(status) OVER w AS prev_status, lag(error_code) OVER w AS prev_code, row_number() OVER w AS rn
    FROM r WINDOW w AS (PARTITION BY atm_id ORDER BY time)
), e AS (
    SELECT *, CASE
        WHEN rn = 1 THEN 'atm_first_report'
        WHEN status <> prev_status THEN 'status_change'
        WHEN coalesce(error_code, '') <> '' AND coalesce(prev_code, '') = '' THEN 'new_error'
        WHEN coalesce(prev_code, '') <> '' AND coalesce(error_code, '') = '' THEN 'error_resolved'
        WHEN cash_level_percent < 20 THEN 'low_cash'
    END AS event_type
    FROM l
)
SELECT atm_id || '_' || strftime(time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
           || CASE WHEN epoch_us(time) % 1000000 = 0 THEN ''
                   ELSE '.' || lpad(CAST(epoch_us(time) % 1000000 AS VARCHAR), 6, '0') END AS event_id,
       atm_id, time, event_type,
       CASE WHEN event_type = 'new_error' OR status = 'error' THEN 'high'
            WHEN event_type = 'low_cash' OR status = 'offline' THEN 'medium'
            WHEN event_type = 'error_resolved' THEN 'low'
            ELSE 'info' END AS severity,
       status,
       CASE event_type
            WHEN 'atm_first_report' THEN atm_id || ' reported for the first time with status ' || status
            WHEN 'status_change' THEN atm_id || ' changed status to ' || status
            WHEN 'new_error' THEN atm_id || ' raised error ' || error_code || ': ' || coalesce(error_message, '')
            WHEN 'error_resolved' THEN atm_id || ' cleared its error'
            ELSE atm_id || ' cash level is low at ' || printf('%.2f', cash_level_percent) || '%'
       END AS description
FROM e
WHERE event_type IS NOT NULL
ORDER BY time DESC, atm_id
LIMIT 20
