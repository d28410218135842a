-- Churn for every combination of the four dashboard filters.
SELECT grouping(gender, contract, paymentmethod, internetservice)::INTEGER AS open_filters,
       gender, contract, paymentmethod, internetservice,
       count(*) AS n_customers, sum(churn)::BIGINT AS n_churned, avg(churn) AS churn_rate
FROM subscriber_silver
GROUP BY CUBE (gender, contract, paymentmethod, internetservice)
HAVING count(*) > 0
