-- ROC and precision-recall points at every distinct score of each run.
WITH steps AS (
    SELECT DISTINCT run_id, score AS threshold,
           (sum(churn) OVER from_top)::BIGINT AS tp, (sum(1 - churn) OVER from_top)::BIGINT AS fp,
           (sum(churn) OVER run)::BIGINT AS churners, (sum(1 - churn) OVER run)::BIGINT AS others
    FROM risk_scores WHERE score BETWEEN 0 AND 1 AND churn IN (0, 1)
    WINDOW run AS (PARTITION BY run_id), from_top AS (PARTITION BY run_id ORDER BY score DESC)
)
SELECT run_id, threshold, tp, fp, coalesce(tp / nullif(churners, 0), 0) AS recall,
       coalesce(fp / nullif(others, 0), 0) AS false_positive_rate, tp / (tp + fp) AS precision
FROM steps
