-- Population stability index of each feature per month, against the cleaned customers (the null month).
WITH records AS (
    SELECT NULL::DATE AS month_start, * EXCLUDE (totalcharges, churn) FROM subscriber_silver
    UNION ALL BY NAME
    SELECT DISTINCT date_trunc('month', changed_at)::DATE AS month_start,
           * REPLACE (if(seniorcitizen = 1, 'Yes', 'No') AS seniorcitizen)
    FROM subscriber_updates WHERE NOT is_delete
), bucketed AS (
    SELECT * REPLACE (
        (floor(tenure / 12) + 0)::VARCHAR AS tenure,
        CASE WHEN isfinite(monthlycharges) THEN (floor(monthlycharges / 10) + 0)::VARCHAR END AS monthlycharges
    ) FROM records
), shares AS (
    SELECT month_start, feature, [value] AS bucket, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start, feature) AS share
    FROM bucketed UNPIVOT INCLUDE NULLS (value FOR feature IN (
        seniorcitizen, internetservice, onlinesecurity, techsupport, contract, paperlessbilling, paymentmethod,
        tenure, monthlycharges))
    GROUP BY month_start, feature, value
), sides AS (
    SELECT month_start, feature, bucket, n, 0 AS p, share AS q FROM shares WHERE month_start IS NOT NULL
    UNION ALL
    SELECT unnest((SELECT list_distinct(list(month_start)) FROM shares)), feature, bucket, 0, share, 0
    FROM shares WHERE month_start IS NULL
), buckets AS (
    SELECT month_start, feature, sum(n) AS n, sum(p) = 0 AS unseen,
           greatest(sum(p), 0.0001) AS p, greatest(sum(q), 0.0001) AS q
    FROM sides
    GROUP BY month_start, feature, bucket
)
SELECT month_start, feature, sum(n)::BIGINT AS n_updates, sum((q - p) * ln(q / p)) AS stability_index,
       coalesce(sum(n) FILTER (unseen), 0) / sum(n) AS unseen_share
FROM buckets
GROUP BY month_start, feature
