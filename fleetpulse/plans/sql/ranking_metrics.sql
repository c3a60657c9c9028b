-- ROC and precision-recall areas of the CPU stand-in score against the labels.
WITH r AS (SELECT DISTINCT atm_id, time, status, error_code FROM telemetry_readings),
lab AS (
    SELECT r.atm_id, r.time,
           CAST((coalesce(r.status = 'error' AND r.error_code IN ('E002', 'E004', 'E005', 'E007', 'E010'), false)
                 OR EXISTS (SELECT 1 FROM r m WHERE m.atm_id = r.atm_id AND m.status = 'maintenance' AND m.time <= r.time AND r.time <= m.time + INTERVAL 4 HOUR)) AS INTEGER) AS label
    FROM r WHERE r.status <> 'maintenance'
),
sc AS (
    SELECT lab.label, coalesce(c.cpu_usage_percent / 100.0, 0.0) AS score
    FROM lab JOIN (SELECT DISTINCT atm_id, time, cpu_usage_percent FROM telemetry_readings) c USING (atm_id, time)
),
pairs AS (
    SELECT (SELECT count(*) FROM sc WHERE label = 1) AS P, (SELECT count(*) FROM sc WHERE label = 0) AS N
),
pts AS (
    SELECT s.score,
           CAST((SELECT count(*) FROM sc WHERE label = 1 AND sc.score >= s.score) AS DOUBLE)
             / (SELECT count(*) FROM sc WHERE sc.score >= s.score) AS precision,
           CAST((SELECT count(*) FROM sc WHERE label = 1 AND sc.score >= s.score) AS DOUBLE) / nullif((SELECT P FROM pairs), 0) AS recall
    FROM (SELECT DISTINCT score FROM sc) AS s
),
pr AS (
    SELECT sum((recall - prev_recall) * (precision + prev_precision) / 2) AS area
    FROM (SELECT *, coalesce(lag(recall) OVER w, 0.0) AS prev_recall, coalesce(lag(precision) OVER w, 1.0) AS prev_precision
          FROM pts WINDOW w AS (ORDER BY score DESC)) AS q
)
SELECT P AS positives, N AS negatives,
       CASE WHEN P > 0 AND N > 0 THEN
           (SELECT sum(k.kp * (SELECT count(*) FROM sc n WHERE n.label = 0 AND n.score < k.score)
                       + 0.5 * k.kp * (SELECT count(*) FROM sc n WHERE n.label = 0 AND n.score = k.score))
            FROM (SELECT score, count(*) AS kp FROM sc WHERE label = 1 GROUP BY score) k) / (CAST(P AS DOUBLE) * N) END AS roc_auc,
       CASE WHEN P > 0 AND N > 0 THEN abs((SELECT area FROM pr)) END AS pr_auc
FROM pairs
