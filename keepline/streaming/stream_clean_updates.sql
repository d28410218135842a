-- Each distinct update that is no delete, cleaned and capped at the cleaned customers' fences.
WITH quartiles AS (
    SELECT quantile_cont(totalcharges, 0.25) AS q1, quantile_cont(totalcharges, 0.75) AS q3 FROM subscriber_silver
), updates AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(totalcharges, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(TRY_CAST(totalcharges AS DOUBLE))
                THEN TRY_CAST(totalcharges AS DOUBLE) END AS total
    FROM subscriber_updates WHERE NOT is_delete
)
SELECT * EXCLUDE (received_at, is_delete, total) REPLACE (
    if(seniorcitizen = 1, 'Yes', 'No') AS seniorcitizen,
    least(greatest(coalesce(total, 0), (SELECT q1 - 1.5 * (q3 - q1) FROM quartiles)),
          (SELECT q3 + 1.5 * (q3 - q1) FROM quartiles)) AS totalcharges,
    if(churn = 'Yes', 1, 0) AS churn
)
FROM updates
