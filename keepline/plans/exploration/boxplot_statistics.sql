-- Quartiles, fences, whiskers and outlier counts of tenure and both charges.
WITH numbers AS (
    SELECT * FROM (SELECT customerid, tenure::DOUBLE AS tenure, monthlycharges, totalcharges FROM subscriber_silver)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (tenure, monthlycharges, totalcharges))
), fences AS (
    SELECT column_name,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers WHERE isfinite(value)
    GROUP BY column_name
)
SELECT column_name, count(value) AS n_values, q1, median, q3, lower_fence, upper_fence,
       min(value) FILTER (value >= lower_fence) AS lower_whisker,
       max(value) FILTER (value <= upper_fence) AS upper_whisker,
       count(*) FILTER (value < lower_fence) AS n_below,
       count(*) FILTER (value > upper_fence) AS n_above
FROM (VALUES ('tenure'), ('monthlycharges'), ('totalcharges')) AS measures(column_name)
LEFT JOIN fences USING (column_name)
LEFT JOIN (FROM numbers WHERE isfinite(value)) USING (column_name)
GROUP BY column_name, q1, median, q3, lower_fence, upper_fence
