-- Days from each run's first flag to the customer's first churn notice.
WITH notices AS (
    SELECT customerid, min(changed_at) AS notice
    FROM subscriber_updates
    WHERE NOT is_delete AND churn = 'Yes'
    GROUP BY customerid
), leads AS (
    SELECT run_id, max(notice::DATE - scored_at::DATE) FILTER (score >= 0.4::DOUBLE) AS lead_days
    FROM risk_scores JOIN notices USING (customerid)
    WHERE score IS NOT NULL AND scored_at < notice
    GROUP BY run_id, customerid
)
SELECT run_id, count(*) AS n_churners, count(lead_days) AS n_warned, n_warned / n_churners AS warned_share,
       avg(lead_days) AS mean_lead_days, quantile_cont(lead_days::DOUBLE, 0.5) AS median_lead_days
FROM leads
GROUP BY run_id
