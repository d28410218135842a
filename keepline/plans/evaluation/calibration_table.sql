-- Mean score against observed churn in ten score bins per run.
SELECT run_id, least(floor(10 * score), 9)::INTEGER AS bin, count(*) AS n_rows, avg(score) AS mean_score,
       avg(churn) AS churn_rate, avg((score - churn) ** 2) AS brier_score
FROM risk_scores WHERE score BETWEEN 0 AND 1 AND churn IN (0, 1)
GROUP BY run_id, bin
