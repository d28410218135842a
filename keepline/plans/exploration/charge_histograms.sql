-- Customers and churners in 50 equal bins of each charge.
WITH numbers AS (
    SELECT * FROM (SELECT churn, monthlycharges, totalcharges FROM subscriber_silver)
    UNPIVOT (value FOR column_name IN (monthlycharges, totalcharges))
    WHERE isfinite(value)
), ranges AS (
    SELECT column_name, min(value) AS lo, max(value) AS hi FROM numbers GROUP BY column_name
), bins AS (
    SELECT *, unnest(range(if(hi > lo, 50, 1)))::INTEGER AS bin FROM ranges
), placed AS (
    SELECT column_name, churn, if(hi > lo, least(floor(50 * (value - lo) / (hi - lo)), 49), 0)::INTEGER AS bin
    FROM numbers JOIN ranges USING (column_name)
)
SELECT column_name, bin, lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
       count(churn) AS n_customers, count(*) FILTER (churn = 1) AS n_churned
FROM bins LEFT JOIN placed USING (column_name, bin)
GROUP BY column_name, bin, lo, hi
