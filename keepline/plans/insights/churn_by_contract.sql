-- Churn and mean charges per contract type of the tidied, cleaned and capped raw records.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM subscriber_bronze
), stripped AS (
    SELECT row_no, field_name,
           nullif(regexp_replace(text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS value,
           translate(value, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
    FROM (SELECT * EXCLUDE (seniorcitizen, tenure, monthlycharges) FROM numbered)
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE row_no)))
), spellings AS (
    SELECT field_name, min(allowed_value) AS spelling,
           translate(allowed_value, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
    FROM category_codes
    GROUP BY ALL
), tidied AS (
    SELECT row_no,
           map(list(field_name), list(coalesce(spelling, if(field_name = 'customerid', folded, value)))) AS tidy
    FROM stripped LEFT JOIN spellings USING (field_name, folded)
    GROUP BY row_no
), cleaned AS (
    SELECT tidy['contract'] AS contract, tidy['churn'] AS label, monthlycharges, tidy['totalcharges'] AS text,
           CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(TRY_CAST(text AS DOUBLE))
                THEN TRY_CAST(text AS DOUBLE) ELSE 0 END AS total
    FROM numbered JOIN tidied USING (row_no)
), fenced AS (
    SELECT *, quantile_cont(total, 0.25) OVER () AS q1, quantile_cont(total, 0.75) OVER () AS q3 FROM cleaned
)
SELECT contract, count(*) AS n_customers, count(*) FILTER (label = 'Yes') AS n_churned,
       n_churned / n_customers AS churn_rate,
       avg(monthlycharges) FILTER (isfinite(monthlycharges)) AS mean_monthly_charges,
       avg(least(greatest(total, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1))) AS mean_total_charges
FROM fenced
GROUP BY contract
