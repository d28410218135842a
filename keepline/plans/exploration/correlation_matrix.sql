-- Pearson's coefficient for each ordered pair of the numeric columns.
WITH numbers AS (
    SELECT * FROM (
        SELECT customerid, tenure::DOUBLE AS tenure, monthlycharges, totalcharges, churn::DOUBLE AS churn
        FROM subscriber_silver
    ) UNPIVOT (value FOR name IN (tenure, monthlycharges, totalcharges, churn))
    WHERE isfinite(value)
), found AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_pairs,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS correlation
    FROM numbers a JOIN numbers b USING (customerid)
    GROUP BY a.name, b.name
), pairs AS (
    SELECT column_a, unnest(['tenure', 'monthlycharges', 'totalcharges', 'churn']) AS column_b
    FROM (SELECT unnest(['tenure', 'monthlycharges', 'totalcharges', 'churn']) AS column_a)
)
SELECT column_a, column_b, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM pairs LEFT JOIN found USING (column_a, column_b)
