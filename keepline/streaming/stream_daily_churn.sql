-- Distinct updates, deletes and churn notices per day of change.
SELECT changed_at::DATE AS change_day, count(*) AS n_updates, count(*) FILTER (is_delete) AS n_deletes,
       count(*) FILTER (is_notice) AS n_churn_notices,
       coalesce(sum(monthlycharges) FILTER (is_notice AND isfinite(monthlycharges)), 0) AS churned_monthly_charges
FROM (SELECT DISTINCT *, NOT is_delete AND churn = 'Yes' AS is_notice FROM subscriber_updates)
GROUP BY change_day
