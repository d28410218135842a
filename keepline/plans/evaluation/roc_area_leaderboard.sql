-- Runs ranked by ROC area, from the churners' mean ranks.
WITH ranked AS (
    SELECT run_id, churn, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM risk_scores WHERE score BETWEEN 0 AND 1 AND churn IN (0, 1)
    WINDOW by_score AS (PARTITION BY run_id ORDER BY score)
), areas AS (
    SELECT run_id, model_name, count(churn) AS n_rows, count(*) FILTER (churn = 1) AS n_churned,
           (sum(mean_rank * churn) - n_churned * (n_churned + 1) / 2)
               / nullif(n_churned * (n_rows - n_churned), 0) AS roc_area
    FROM model_runs LEFT JOIN ranked USING (run_id)
    GROUP BY run_id, model_name
)
SELECT *, (CASE WHEN roc_area IS NOT NULL THEN rank() OVER (ORDER BY roc_area DESC NULLS LAST) END)::INTEGER AS area_rank
FROM areas
