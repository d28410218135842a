-- Churn rate and prediction quality, overall and by each dashboard filter.
WITH newest AS (
    SELECT customerid, score FROM risk_scores
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY scored_at DESC, score_id DESC) = 1
), records AS (
    SELECT coalesce(churn = 'Yes', false) AS churned, score >= 0.4 AS flagged,
           unnest(['all', 'gender', 'contract', 'paymentmethod', 'internetservice']) AS dimension,
           unnest([NULL, gender, contract, paymentmethod, internetservice]) AS value
    FROM subscriber_bronze LEFT JOIN newest USING (customerid)
    UNION ALL
    SELECT NULL, NULL, 'all', NULL
)
SELECT dimension, value, count(churned) AS n_records, count(*) FILTER (churned) AS n_churned,
       coalesce(n_churned / nullif(n_records, 0), 0) AS churn_rate,
       count(*) FILTER (churned AND flagged) AS tp, count(*) FILTER (NOT churned AND flagged) AS fp,
       count(*) FILTER (churned AND NOT flagged) AS fn, count(*) FILTER (NOT churned AND NOT flagged) AS tn,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce((tp + tn) / nullif(count(flagged), 0), 0) AS accuracy
FROM records
GROUP BY dimension, value
