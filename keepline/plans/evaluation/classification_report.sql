-- Per-class measures, their averages and the accuracy per run at threshold 0.4.
WITH judged AS (
    SELECT run_id, churn, (score >= 0.4)::INTEGER AS flagged, unnest([0, 1]) AS label
    FROM risk_scores WHERE score BETWEEN 0 AND 1 AND churn IN (0, 1)
), classes AS (
    SELECT run_id, label,
           count(*) FILTER (churn = label) AS support,
           count(*) FILTER (churn = label AND flagged = label) AS hits,
           coalesce(hits / nullif(count(*) FILTER (flagged = label), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           ((20000 * count(*) FILTER (churn = flagged) + count(*)) // (2 * count(*))) / 10000 AS accuracy
    FROM judged
    GROUP BY run_id, label
)
SELECT run_id, label::VARCHAR AS line, p AS precision, r AS recall, f AS f1, support, accuracy FROM classes
UNION ALL
SELECT run_id, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT, accuracy FROM classes GROUP BY run_id, accuracy
UNION ALL
SELECT run_id, 'weighted', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
       sum(support)::BIGINT, accuracy
FROM classes GROUP BY run_id, accuracy
