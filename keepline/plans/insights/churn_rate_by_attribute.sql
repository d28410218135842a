-- Churn, lift and lost monthly charges per attribute value.
SELECT attribute, value, count(*) AS n_customers, sum(churn)::BIGINT AS n_churned, avg(churn) AS churn_rate,
       avg(churn) / (SELECT nullif(avg(churn), 0) FROM subscriber_silver) AS lift,
       coalesce(sum(monthlycharges) FILTER (churn = 1 AND isfinite(monthlycharges)), 0) AS lost_monthly_charges
FROM subscriber_silver
UNPIVOT INCLUDE NULLS (
    value FOR attribute IN (COLUMNS(* EXCLUDE (customerid, tenure, monthlycharges, totalcharges, churn)))
)
GROUP BY attribute, value
