-- Odds ratios of churn per attribute value: crude, and within contract type and year of tenure.
WITH customers AS (
    SELECT *, floor(tenure / 12) AS years, count(*) OVER stratum AS n, sum(churn) OVER stratum AS leavers,
           count(*) OVER () AS n_all, sum(churn) OVER () AS all_leavers
    FROM subscriber_silver
    WINDOW stratum AS (PARTITION BY contract, floor(tenure / 12))
), cells AS (
    SELECT attribute, value, n, leavers, n_all, all_leavers, sum(churn) AS gone, sum(1 - churn) AS kept
    FROM customers UNPIVOT INCLUDE NULLS (value FOR attribute IN (
        gender, seniorcitizen, partner, dependents, phoneservice, multiplelines, internetservice, onlinesecurity,
        onlinebackup, deviceprotection, techsupport, streamingtv, streamingmovies, paperlessbilling, paymentmethod
    ))
    GROUP BY attribute, value, contract, years, n, leavers, n_all, all_leavers
)
SELECT attribute, value, sum(gone + kept)::BIGINT AS n_customers,
       sum(gone) * (n_all - all_leavers - sum(kept)) / nullif(sum(kept) * (all_leavers - sum(gone)), 0)
           AS crude_odds_ratio,
       sum(gone * (n - leavers - kept) / n) / nullif(sum(kept * (leavers - gone) / n), 0) AS adjusted_odds_ratio
FROM cells
GROUP BY attribute, value, n_all, all_leavers
