-- Kaplan-Meier survival per contract type and month of tenure.
WITH months AS (
    SELECT contract, tenure,
           (sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure DESC))::BIGINT AS n_at_risk,
           count(*) FILTER (churn = 1) AS n_churned, count(*) FILTER (churn = 0) AS n_censored
    FROM subscriber_silver
    WHERE tenure >= 0
    GROUP BY contract, tenure
)
SELECT *, n_churned / n_at_risk AS hazard,
       product(1 - n_churned / n_at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM months
