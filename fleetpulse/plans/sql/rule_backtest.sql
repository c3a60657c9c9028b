-- Dry run of the network rule over every distinct reading (threshold 3, compared with milliseconds).
SELECT atm_id, time, 'network_issues' AS rule_type, 3.0::DOUBLE AS threshold,
       coalesce(network_status = 'disconnected', false) OR coalesce(network_latency_ms > 3, false) AS would_trigger,
       CASE WHEN coalesce(network_status = 'disconnected', false) OR coalesce(network_latency_ms > 3, false) THEN 'high' END AS severity
FROM (SELECT DISTINCT atm_id, time, network_status, network_latency_ms FROM telemetry_readings) AS r
