-- Exact median and 95th percentile of duration per five-minute window and endpoint.
WITH e AS (
    SELECT *, array_to_string(list_transform(string_split(p2, '/'), lambda s:
              CASE WHEN regexp_full_match(s, '[0-9]+')
                     OR regexp_full_match(s, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                     OR lower(s) LIKE 'atm-%' THEN '{id}' ELSE s END), '/') AS endpoint,
           make_timestamptz(CAST(floor(epoch_us(time) / 300e6) AS BIGINT) * 300000000) AS window_start
    FROM (
        SELECT *, CASE WHEN length(p1) > 1 AND p1 LIKE '%/' THEN p1[1:length(p1) - 1] ELSE p1 END AS p2
        FROM (SELECT *, split_part(path, '?', 1) AS p1 FROM api_requests) AS a
    ) AS b
)
SELECT window_start, endpoint, count(*) AS requests,
       quantile_cont(duration_seconds, 0.5) AS p50, quantile_cont(duration_seconds, 0.95) AS p95
FROM e GROUP BY window_start, endpoint
