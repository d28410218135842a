-- True against predicted churn per run at threshold 0.4.
WITH judged AS (
    SELECT run_id, churn, (score >= 0.4)::INTEGER AS flagged,
           unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
    FROM risk_scores WHERE score BETWEEN 0 AND 1 AND churn IN (0, 1)
)
SELECT run_id, actual, predicted,
       count(*) FILTER (churn = actual AND flagged = predicted) AS n_rows,
       coalesce(n_rows / nullif(count(*) FILTER (churn = actual), 0), 0) AS share_of_actual
FROM judged
GROUP BY run_id, actual, predicted
