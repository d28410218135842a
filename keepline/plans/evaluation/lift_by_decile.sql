-- Lift and captured churners per tenth of each run's scores.
WITH placed AS (
    SELECT run_id, score, churn,
           10 * (row_number() OVER (PARTITION BY run_id ORDER BY score DESC, score_id) - 1)
               // count(*) OVER (PARTITION BY run_id) + 1 AS tenth,
           nullif(avg(churn) OVER (PARTITION BY run_id), 0) AS run_rate,
           nullif(sum(churn) OVER (PARTITION BY run_id), 0) AS run_churners
    FROM risk_scores WHERE score BETWEEN 0 AND 1 AND churn IN (0, 1)
)
SELECT run_id, tenth::INTEGER AS decile, count(*) AS n_rows, sum(churn)::BIGINT AS n_churned, min(score) AS min_score,
       avg(churn) / run_rate AS lift,
       sum(sum(churn)) OVER (PARTITION BY run_id ORDER BY tenth) / run_churners AS captured_share
FROM placed
GROUP BY run_id, tenth, run_rate, run_churners
