-- Each active customer as known at every month's start, and whether a notice followed within 90 days.
WITH span AS (
    SELECT min(changed_at) AS first_change, max(changed_at) AS last_change FROM subscriber_updates
), snapshots AS (
    SELECT unnest(generate_series(date_trunc('month', first_change) + INTERVAL 1 MONTH, last_change, INTERVAL 1 MONTH))
           AS snapshot, last_change
    FROM span
), updates AS (
    SELECT DISTINCT *, NOT is_delete AND churn IS NOT DISTINCT FROM 'Yes' AS is_notice
    FROM subscriber_updates WHERE customerid IS NOT NULL
), known AS (
    SELECT *, lead(monthlycharges) OVER newest_first AS earlier_charges,
           count(*) FILTER (changed_at >= snapshot - INTERVAL 90 DAY) OVER customer AS n_recent_updates,
           count(*) FILTER (is_notice) OVER customer AS n_earlier_notices
    FROM snapshots JOIN updates ON changed_at < snapshot AND received_at < snapshot
    WINDOW customer AS (PARTITION BY snapshot, customerid),
           newest_first AS (PARTITION BY snapshot, customerid ORDER BY changed_at DESC, update_id DESC)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT snapshot::DATE AS snapshot_date, customerid, contract, tenure, monthlycharges,
       snapshot::DATE - changed_at::DATE AS days_since_change,
       CASE WHEN isfinite(monthlycharges) AND isfinite(earlier_charges) THEN monthlycharges - earlier_charges END
           AS bill_change,
       n_recent_updates, n_earlier_notices,
       CASE WHEN snapshot + INTERVAL 90 DAY <= last_change THEN EXISTS (
           FROM updates later
           WHERE later.customerid = known.customerid AND later.is_notice
             AND later.changed_at >= snapshot AND later.changed_at < snapshot + INTERVAL 90 DAY
       )::INT END AS churn_next
FROM known
WHERE NOT is_delete AND NOT is_notice
