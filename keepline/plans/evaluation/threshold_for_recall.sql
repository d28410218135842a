-- Each run's highest threshold that reaches a target recall.
WITH cut_offs AS (
    SELECT DISTINCT run_id, score AS threshold, count(*) OVER from_top AS n_flagged, sum(churn) OVER from_top AS tp,
           count(*) OVER run AS n_rows, sum(churn) OVER run AS n_churned
    FROM risk_scores
    WHERE score BETWEEN 0 AND 1 AND churn IN (0, 1)
    WINDOW run AS (PARTITION BY run_id), from_top AS (PARTITION BY run_id ORDER BY score DESC)
)
SELECT run_id, target_percent, threshold, n_flagged, tp / n_churned AS recall, tp / n_flagged AS precision,
       (n_rows - n_churned - n_flagged + 2 * tp) / n_rows AS accuracy
FROM (SELECT *, unnest([50, 70, 80, 90, 95]) AS target_percent FROM cut_offs)
WHERE n_churned > 0 AND 100 * tp >= target_percent * n_churned
QUALIFY row_number() OVER (PARTITION BY run_id, target_percent ORDER BY threshold DESC) = 1
