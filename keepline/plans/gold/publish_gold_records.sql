-- Raw records with their customer's newest score.
WITH newest AS (
    SELECT customerid, run_id, score FROM risk_scores
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT records.*, run_id, score AS churn_probability, (score >= 0.4)::INTEGER AS churn_prediction
FROM subscriber_bronze AS records LEFT JOIN newest USING (customerid)
