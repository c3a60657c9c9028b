-- Episodes where a preset monitoring condition holds for its hold time.
WITH s AS (
    SELECT DISTINCT ON (metric, instance, list_sort(map_entries(labels)), time) metric, instance, labels, time, value
    FROM metric_samples WHERE metric LIKE '%\_total' ESCAPE '\'
), d AS (
    SELECT *, CASE WHEN lag(value) OVER w IS NULL THEN 0.0 WHEN value >= lag(value) OVER w THEN value - lag(value) OVER w ELSE value END AS delta,
           lag(time) OVER w AS prev_time
    FROM s WINDOW w AS (PARTITION BY metric, instance, list_sort(map_entries(labels)) ORDER BY time)
), inc AS (
    SELECT a.metric, a.instance, a.labels, a.time,
           coalesce((SELECT sum(b.delta) FROM d b
                     WHERE b.metric = a.metric AND b.instance = a.instance AND list_sort(map_entries(b.labels)) IS NOT DISTINCT FROM list_sort(map_entries(a.labels))
                       AND b.time <= a.time AND b.prev_time >= a.time - INTERVAL 5 MINUTE), 0.0) AS increase
    FROM d a
), g AS (
    SELECT instance, time,
           first(value) FILTER (WHERE metric = 'node_memory_MemAvailable_bytes') AS mem_avail,
           first(value) FILTER (WHERE metric = 'node_memory_MemTotal_bytes') AS mem_total,
           first(value) FILTER (WHERE metric = 'node_filesystem_avail_bytes' AND labels['mountpoint'] = '/') AS fs_avail,
           first(value) FILTER (WHERE metric = 'node_filesystem_size_bytes' AND labels['mountpoint'] = '/') AS fs_size,
           first(value) FILTER (WHERE metric = 'cache_memory_used_bytes') AS cache_used,
           first(value) FILTER (WHERE metric = 'cache_memory_max_bytes') AS cache_max,
           first(value) FILTER (WHERE metric = 'db_backends') AS backends,
           first(value) FILTER (WHERE metric = 'db_max_connections') AS max_conn
    FROM metric_samples GROUP BY instance, time
), ratios AS (
    SELECT instance, time, 'memory' AS ratio, 100 * (1 - mem_avail / nullif(mem_total, 0)) AS value FROM g WHERE mem_avail IS NOT NULL AND mem_total IS NOT NULL
    UNION ALL SELECT instance, time, 'disk', 100 * (1 - fs_avail / nullif(fs_size, 0)) FROM g WHERE fs_avail IS NOT NULL AND fs_size IS NOT NULL
    UNION ALL SELECT instance, time, 'cache', 100 * cache_used / nullif(cache_max, 0) FROM g WHERE cache_used IS NOT NULL AND cache_max IS NOT NULL
    UNION ALL SELECT instance, time, 'connections', 100 * backends / nullif(max_conn, 0) FROM g WHERE backends IS NOT NULL AND max_conn IS NOT NULL
),
busy AS (
    SELECT instance, time, 100 - 100 * avg(increase / 300.0) AS busy
    FROM inc WHERE metric = 'node_cpu_seconds_total' AND labels['mode'] = 'idle' GROUP BY instance, time
), pts AS (
    SELECT 'target_down' AS alert, 'critical' AS severity, 1 AS hold, instance, time, coalesce(value = 0, false) AS holds
    FROM (SELECT DISTINCT ON (instance, time) instance, time, value FROM metric_samples WHERE metric = 'up') AS u
    UNION ALL SELECT 'high_memory', 'warning', 5, instance, time, coalesce(value > 85, false) FROM ratios WHERE ratio = 'memory'
    UNION ALL SELECT 'high_disk', 'warning', 5, instance, time, coalesce(value > 85, false) FROM ratios WHERE ratio = 'disk'
    UNION ALL SELECT 'high_cache', 'warning', 5, instance, time, coalesce(value > 80, false) FROM ratios WHERE ratio = 'cache'
    UNION ALL SELECT 'high_connections', 'warning', 5, instance, time, coalesce(value > 80, false) FROM ratios WHERE ratio = 'connections'
    UNION ALL SELECT 'high_cpu', 'warning', 5, instance, time, coalesce(busy > 80, false) FROM busy
), f AS (
    SELECT *, CASE WHEN holds AND (lag(holds) OVER w IS NULL OR NOT lag(holds) OVER w
                                   OR time - lag(time) OVER w > INTERVAL 2 MINUTE) THEN 1 ELSE 0 END AS st
    FROM pts WINDOW w AS (PARTITION BY alert, instance ORDER BY time)
), e AS (
    SELECT *, sum(st) OVER (PARTITION BY alert, instance ORDER BY time ROWS UNBOUNDED PRECEDING) AS ep FROM f
)
SELECT alert, instance, any_value(severity) AS severity, min(time) AS start, max(time) AS "end",
       min(time) + to_minutes(any_value(hold)) AS fired_at
FROM e WHERE holds GROUP BY alert, instance, ep
HAVING max(time) - min(time) >= to_minutes(any_value(hold))
