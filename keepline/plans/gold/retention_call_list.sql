-- Per contract type, the hundred flagged, remaining customers with the highest expected loss.
WITH newest AS (
    SELECT customerid, score FROM risk_scores
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY scored_at DESC, score_id DESC) = 1
), bills AS (
    SELECT customerid, contract, max(monthlycharges) AS monthlycharges
    FROM subscriber_bronze ANTI JOIN (FROM subscriber_bronze WHERE churn = 'Yes') USING (customerid)
    WHERE contract IS NOT NULL AND isfinite(monthlycharges) AND monthlycharges > 0
    GROUP BY customerid, contract
)
SELECT contract,
       (row_number() OVER (PARTITION BY contract ORDER BY score * monthlycharges DESC, customerid))::INTEGER
           AS call_rank,
       customerid, score, monthlycharges, score * monthlycharges AS expected_loss
FROM bills JOIN newest USING (customerid)
WHERE score >= 0.4
QUALIFY call_rank <= 100
