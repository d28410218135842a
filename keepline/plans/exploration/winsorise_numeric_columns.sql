-- Tenure and both charges capped at their fences.
WITH numbers AS (
    SELECT * FROM (SELECT customerid, tenure::DOUBLE AS tenure, monthlycharges, totalcharges FROM subscriber_silver)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (tenure, monthlycharges, totalcharges))
), fences AS (
    SELECT column_name,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers WHERE isfinite(value)
    GROUP BY column_name
), capped AS (
    SELECT customerid, column_name, value,
           CASE WHEN isnan(value) THEN value
                WHEN value < lower_fence THEN lower_fence
                WHEN value > upper_fence THEN upper_fence
                ELSE value END AS kept
    FROM numbers LEFT JOIN fences USING (column_name)
)
SELECT customerid,
       any_value(kept) FILTER (column_name = 'tenure') AS tenure,
       any_value(kept) FILTER (column_name = 'monthlycharges') AS monthlycharges,
       any_value(kept) FILTER (column_name = 'totalcharges') AS totalcharges,
       (count(*) FILTER (kept <> value))::INTEGER AS n_capped
FROM capped
GROUP BY customerid
