-- Reset-aware counter increase over the trailing five minutes at each sample.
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
)
SELECT metric, instance, labels, time, increase, increase / 300.0 AS rate FROM inc
