-- Churn per contract type over each customer's winning update.
WITH winners AS (
    SELECT * FROM subscriber_updates
    WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT contract, count(*) AS n_customers, count(*) FILTER (churn = 'Yes') AS n_churned,
       n_churned / n_customers AS churn_rate,
       coalesce(sum(monthlycharges) FILTER (churn IS DISTINCT FROM 'Yes' AND isfinite(monthlycharges)), 0)
           AS active_monthly_charges
FROM winners WHERE NOT is_delete
GROUP BY contract
