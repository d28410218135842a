-- Finite values outside their column's fences.
WITH numbers AS (
    SELECT * FROM (SELECT customerid, tenure::DOUBLE AS tenure, monthlycharges, totalcharges FROM subscriber_silver)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (tenure, monthlycharges, totalcharges))
), fences AS (
    SELECT column_name,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers WHERE isfinite(value)
    GROUP BY column_name
)
SELECT customerid, column_name, value,
       if(value < lower_fence, 'low', 'high') AS side,
       if(value < lower_fence, lower_fence, upper_fence) AS fence
FROM numbers JOIN fences USING (column_name)
WHERE isfinite(value) AND value NOT BETWEEN lower_fence AND upper_fence
