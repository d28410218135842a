-- Confusion counts and rates per run at four thresholds.
WITH judged AS (
    SELECT run_id, churn, score, unnest([0.5, 0.4, 0.3, 0.25]::DOUBLE[]) AS threshold
    FROM risk_scores WHERE score BETWEEN 0 AND 1 AND churn IN (0, 1)
)
SELECT run_id, threshold,
       count(*) FILTER (churn = 1 AND score >= threshold) AS tp,
       count(*) FILTER (churn = 0 AND score >= threshold) AS fp,
       count(*) FILTER (churn = 1 AND score < threshold) AS fn,
       count(*) FILTER (churn = 0 AND score < threshold) AS tn,
       (tp + tn) / count(*) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM judged
GROUP BY run_id, threshold
