-- Stored readings and rejected payloads of the batch.
WITH p AS (SELECT *, CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END THEN body END AS jb FROM telemetry_payloads),
t AS (
    SELECT received_at, body, CASE WHEN (jb IS NOT NULL) THEN CASE WHEN regexp_matches(CASE WHEN json_type(jb, '$.timestamp') = 'VARCHAR' THEN json_extract_string(jb, '$.timestamp') END, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
            THEN TRY_CAST(CASE WHEN regexp_matches(CASE WHEN json_type(jb, '$.timestamp') = 'VARCHAR' THEN json_extract_string(jb, '$.timestamp') END, '(Z|[+-]\d{2}:\d{2})$') THEN CASE WHEN json_type(jb, '$.timestamp') = 'VARCHAR' THEN json_extract_string(jb, '$.timestamp') END ELSE CASE WHEN json_type(jb, '$.timestamp') = 'VARCHAR' THEN json_extract_string(jb, '$.timestamp') END || 'Z' END AS TIMESTAMPTZ) END END AS time,
       CASE WHEN (jb IS NOT NULL) THEN CASE WHEN json_type(jb, '$.atm_id') = 'VARCHAR' THEN json_extract_string(jb, '$.atm_id') END END AS atm_id,
       CASE WHEN (jb IS NOT NULL) THEN CASE WHEN json_type(jb, '$.status') = 'VARCHAR' THEN json_extract_string(jb, '$.status') END END AS status,
       CASE WHEN (jb IS NOT NULL) THEN CASE WHEN NOT isnan(CASE WHEN json_type(jb, '$.uptime_seconds') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.uptime_seconds') AS DOUBLE) END) AND CASE WHEN json_type(jb, '$.uptime_seconds') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.uptime_seconds') AS DOUBLE) END = floor(CASE WHEN json_type(jb, '$.uptime_seconds') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.uptime_seconds') AS DOUBLE) END) AND CASE WHEN json_type(jb, '$.uptime_seconds') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.uptime_seconds') AS DOUBLE) END BETWEEN -2147483648 AND 2147483647 THEN CAST(CASE WHEN json_type(jb, '$.uptime_seconds') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.uptime_seconds') AS DOUBLE) END AS INTEGER) END END AS uptime_seconds,
       CASE WHEN (jb IS NOT NULL) THEN CASE WHEN json_type(jb, '$.cash_level_percent') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.cash_level_percent') AS DOUBLE) END END AS cash_level_percent,
       CASE WHEN (jb IS NOT NULL) THEN CASE WHEN json_type(jb, '$.temperature_celsius') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.temperature_celsius') AS DOUBLE) END END AS temperature_celsius,
       CASE WHEN (jb IS NOT NULL) THEN CASE WHEN json_type(jb, '$.cpu_usage_percent') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.cpu_usage_percent') AS DOUBLE) END END AS cpu_usage_percent,
       CASE WHEN (jb IS NOT NULL) THEN CASE WHEN json_type(jb, '$.memory_usage_percent') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.memory_usage_percent') AS DOUBLE) END END AS memory_usage_percent,
       CASE WHEN (jb IS NOT NULL) THEN CASE WHEN json_type(jb, '$.disk_usage_percent') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.disk_usage_percent') AS DOUBLE) END END AS disk_usage_percent,
       CASE WHEN (jb IS NOT NULL) THEN CASE WHEN json_type(jb, '$.network_status') = 'VARCHAR' THEN json_extract_string(jb, '$.network_status') END END AS network_status,
       CASE WHEN (jb IS NOT NULL) THEN CASE WHEN NOT isnan(CASE WHEN json_type(jb, '$.network_latency_ms') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.network_latency_ms') AS DOUBLE) END) AND CASE WHEN json_type(jb, '$.network_latency_ms') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.network_latency_ms') AS DOUBLE) END = floor(CASE WHEN json_type(jb, '$.network_latency_ms') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.network_latency_ms') AS DOUBLE) END) AND CASE WHEN json_type(jb, '$.network_latency_ms') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.network_latency_ms') AS DOUBLE) END BETWEEN -2147483648 AND 2147483647 THEN CAST(CASE WHEN json_type(jb, '$.network_latency_ms') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.network_latency_ms') AS DOUBLE) END AS INTEGER) END END AS network_latency_ms,
       CASE WHEN (jb IS NOT NULL) THEN CASE WHEN json_type(jb, '$.error_code') = 'VARCHAR' THEN json_extract_string(jb, '$.error_code') END END AS error_code,
       CASE WHEN (jb IS NOT NULL) THEN CASE WHEN json_type(jb, '$.error_message') = 'VARCHAR' THEN json_extract_string(jb, '$.error_message') END END AS error_message,
           CASE WHEN (jb IS NOT NULL) THEN list_filter([CASE WHEN (CASE WHEN json_type(jb, '$.atm_id') = 'VARCHAR' THEN json_extract_string(jb, '$.atm_id') END IS NULL OR length(CASE WHEN json_type(jb, '$.atm_id') = 'VARCHAR' THEN json_extract_string(jb, '$.atm_id') END) > 20) THEN 'atm_id' END, CASE WHEN (coalesce(json_type(jb, '$.cash_level_percent') NOT IN ('NULL'), false) AND NOT coalesce(NOT isnan(CASE WHEN json_type(jb, '$.cash_level_percent') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.cash_level_percent') AS DOUBLE) END) AND CASE WHEN json_type(jb, '$.cash_level_percent') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.cash_level_percent') AS DOUBLE) END BETWEEN 0 AND 100, false)) THEN 'cash_level_percent' END, CASE WHEN (coalesce(json_type(jb, '$.cpu_usage_percent') NOT IN ('NULL'), false) AND NOT coalesce(NOT isnan(CASE WHEN json_type(jb, '$.cpu_usage_percent') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.cpu_usage_percent') AS DOUBLE) END) AND CASE WHEN json_type(jb, '$.cpu_usage_percent') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.cpu_usage_percent') AS DOUBLE) END BETWEEN 0 AND 100, false)) THEN 'cpu_usage_percent' END, CASE WHEN (coalesce(json_type(jb, '$.disk_usage_percent') NOT IN ('NULL'), false) AND NOT coalesce(NOT isnan(CASE WHEN json_type(jb, '$.disk_usage_percent') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.disk_usage_percent') AS DOUBLE) END) AND CASE WHEN json_type(jb, '$.disk_usage_percent') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.disk_usage_percent') AS DOUBLE) END BETWEEN 0 AND 100, false)) THEN 'disk_usage_percent' END, CASE WHEN coalesce(length(json_extract_string(jb, '$.error_code')) > 10, false) THEN 'error_code' END, CASE WHEN coalesce(length(json_extract_string(jb, '$.error_message')) > 500, false) THEN 'error_message' END, CASE WHEN (coalesce(json_type(jb, '$.memory_usage_percent') NOT IN ('NULL'), false) AND NOT coalesce(NOT isnan(CASE WHEN json_type(jb, '$.memory_usage_percent') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.memory_usage_percent') AS DOUBLE) END) AND CASE WHEN json_type(jb, '$.memory_usage_percent') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.memory_usage_percent') AS DOUBLE) END BETWEEN 0 AND 100, false)) THEN 'memory_usage_percent' END, CASE WHEN (coalesce(json_type(jb, '$.network_latency_ms') NOT IN ('NULL'), false) AND NOT coalesce(CASE WHEN NOT isnan(CASE WHEN json_type(jb, '$.network_latency_ms') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.network_latency_ms') AS DOUBLE) END) AND CASE WHEN json_type(jb, '$.network_latency_ms') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.network_latency_ms') AS DOUBLE) END = floor(CASE WHEN json_type(jb, '$.network_latency_ms') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.network_latency_ms') AS DOUBLE) END) AND CASE WHEN json_type(jb, '$.network_latency_ms') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.network_latency_ms') AS DOUBLE) END BETWEEN -2147483648 AND 2147483647 THEN CAST(CASE WHEN json_type(jb, '$.network_latency_ms') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.network_latency_ms') AS DOUBLE) END AS INTEGER) END >= 0, false)) THEN 'network_latency_ms' END, CASE WHEN (coalesce(json_type(jb, '$.network_status') NOT IN ('NULL'), false) AND NOT coalesce(CASE WHEN json_type(jb, '$.network_status') = 'VARCHAR' THEN json_extract_string(jb, '$.network_status') END IN ('connected', 'disconnected', 'unstable'), false)) THEN 'network_status' END, CASE WHEN NOT coalesce(CASE WHEN json_type(jb, '$.status') = 'VARCHAR' THEN json_extract_string(jb, '$.status') END IN ('online', 'offline', 'error', 'maintenance'), false) THEN 'status' END, CASE WHEN (coalesce(json_type(jb, '$.temperature_celsius') NOT IN ('NULL'), false) AND NOT coalesce(NOT isnan(CASE WHEN json_type(jb, '$.temperature_celsius') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.temperature_celsius') AS DOUBLE) END) AND CASE WHEN json_type(jb, '$.temperature_celsius') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.temperature_celsius') AS DOUBLE) END BETWEEN -10 AND 60, false)) THEN 'temperature_celsius' END, CASE WHEN (CASE WHEN regexp_matches(CASE WHEN json_type(jb, '$.timestamp') = 'VARCHAR' THEN json_extract_string(jb, '$.timestamp') END, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
            THEN TRY_CAST(CASE WHEN regexp_matches(CASE WHEN json_type(jb, '$.timestamp') = 'VARCHAR' THEN json_extract_string(jb, '$.timestamp') END, '(Z|[+-]\d{2}:\d{2})$') THEN CASE WHEN json_type(jb, '$.timestamp') = 'VARCHAR' THEN json_extract_string(jb, '$.timestamp') END ELSE CASE WHEN json_type(jb, '$.timestamp') = 'VARCHAR' THEN json_extract_string(jb, '$.timestamp') END || 'Z' END AS TIMESTAMPTZ) END) IS NULL THEN 'timestamp' END, CASE WHEN (coalesce(json_type(jb, '$.uptime_seconds') NOT IN ('NULL'), false) AND NOT coalesce(CASE WHEN NOT isnan(CASE WHEN json_type(jb, '$.uptime_seconds') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.uptime_seconds') AS DOUBLE) END) AND CASE WHEN json_type(jb, '$.uptime_seconds') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.uptime_seconds') AS DOUBLE) END = floor(CASE WHEN json_type(jb, '$.uptime_seconds') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.uptime_seconds') AS DOUBLE) END) AND CASE WHEN json_type(jb, '$.uptime_seconds') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.uptime_seconds') AS DOUBLE) END BETWEEN -2147483648 AND 2147483647 THEN CAST(CASE WHEN json_type(jb, '$.uptime_seconds') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(json_extract_string(jb, '$.uptime_seconds') AS DOUBLE) END AS INTEGER) END >= 0, false)) THEN 'uptime_seconds' END], lambda x: x IS NOT NULL) ELSE ['body'] END AS bad_fields
    FROM p
), ok AS (
    SELECT * FROM t
    WHERE len(bad_fields) = 0
      AND atm_id IN (SELECT atm_id FROM atm_registry)
      AND NOT EXISTS (SELECT 1 FROM telemetry_readings s WHERE s.atm_id = t.atm_id AND s.time = t.time)
), acc AS (
    SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY atm_id, time ORDER BY received_at, body) = 1
)
SELECT (SELECT count(*) FROM acc) AS processed_count,
       (SELECT count(*) FROM telemetry_payloads) - (SELECT count(*) FROM acc) AS error_count,
       (SELECT count(*) FROM acc) > 0 AS success
