-- Churn within 90 days of the first contact, for the called and the controls of each campaign and offer.
WITH firsts AS (
    SELECT *, contacted_at + INTERVAL 90 DAY AS span_end FROM retention_contacts
    WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign, customerid ORDER BY contacted_at, contact_id) = 1
), outcomes AS (
    SELECT *, coalesce(span_end <= (SELECT max(changed_at) FROM subscriber_updates), false) AS judged, EXISTS (
        FROM subscriber_updates u
        WHERE u.customerid = firsts.customerid AND NOT is_delete AND churn = 'Yes'
          AND changed_at > contacted_at AND changed_at <= span_end
    ) AS churned
    FROM firsts
), counts AS (
    SELECT campaign, offer, count(*) FILTER (NOT judged) AS n_pending,
           count(*) FILTER (judged AND NOT is_control) AS n_called,
           count(*) FILTER (judged AND NOT is_control AND churned) AS n_called_churned,
           count(*) FILTER (judged AND is_control) AS n_control,
           count(*) FILTER (judged AND is_control AND churned) AS n_control_churned,
           n_called_churned / nullif(n_called, 0) AS t, n_control_churned / nullif(n_control, 0) AS c
    FROM outcomes
    GROUP BY campaign, offer
)
SELECT * EXCLUDE (t, c), c - t AS uplift, sqrt(c * (1 - c) / n_control + t * (1 - t) / n_called) AS standard_error,
       (c - t) * n_called AS customers_saved
FROM counts
