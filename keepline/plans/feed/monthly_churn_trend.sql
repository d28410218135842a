-- Churn per month and contract type, with the month before.
WITH last_of_month AS (
    SELECT *, date_trunc('month', changed_at)::DATE AS month_start FROM subscriber_updates
    WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid, month_start ORDER BY changed_at DESC, update_id DESC) = 1
), rates AS (
    SELECT month_start, contract, count(*) AS n_customers, count(*) FILTER (churn = 'Yes') AS n_churned,
           n_churned / n_customers AS churn_rate
    FROM last_of_month WHERE NOT is_delete
    GROUP BY month_start, contract
)
SELECT rates.*, earlier.churn_rate AS previous_rate
FROM rates LEFT JOIN rates AS earlier
  ON earlier.contract IS NOT DISTINCT FROM rates.contract AND earlier.month_start + INTERVAL 1 MONTH = rates.month_start
