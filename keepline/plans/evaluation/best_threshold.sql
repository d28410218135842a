-- Each run's score with the best F1 as a threshold.
WITH steps AS (
    SELECT DISTINCT run_id, score AS threshold,
           (sum(churn) OVER from_top)::BIGINT AS tp, (sum(1 - churn) OVER from_top)::BIGINT AS fp,
           (sum(churn) OVER run)::BIGINT AS churners
    FROM risk_scores WHERE score BETWEEN 0 AND 1 AND churn IN (0, 1)
    WINDOW run AS (PARTITION BY run_id), from_top AS (PARTITION BY run_id ORDER BY score DESC)
)
SELECT run_id, threshold, tp, fp, churners - tp AS fn, tp / (tp + fp) AS precision, tp / churners AS recall,
       2 * tp / (tp + fp + churners) AS f1
FROM steps
WHERE churners > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1
