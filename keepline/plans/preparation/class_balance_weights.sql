-- Size, share, balanced weight and shortfall of each churn class.
SELECT churn, n_customers,
       n_customers / sum(n_customers) OVER () AS share,
       sum(n_customers) OVER () / (count(*) OVER () * n_customers) AS weight,
       max(n_customers) OVER () - n_customers AS n_to_add
FROM (SELECT churn, count(*) AS n_customers FROM subscriber_silver GROUP BY churn)
