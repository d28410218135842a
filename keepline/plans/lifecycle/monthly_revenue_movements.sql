-- Changes in recurring revenue per month and cause. Opening and closing revenue are summed from the bills then valid.
WITH states AS (
    SELECT DISTINCT customerid, changed_at, update_id, NOT is_delete AND churn IS DISTINCT FROM 'Yes' AS active,
           CASE WHEN isfinite(monthlycharges) AND monthlycharges > 0 THEN monthlycharges ELSE 0 END AS bill
    FROM (
        FROM subscriber_updates
        UNION ALL BY NAME SELECT *, TIMESTAMP '0001-01-01' AS changed_at, false AS is_delete FROM subscriber_bronze
    )
    WHERE customerid IS NOT NULL
), counted AS (
    SELECT * FROM states
    WHERE update_id IS NULL OR NOT active OR bill > 0
    QUALIFY row_number() OVER (PARTITION BY customerid, update_id ORDER BY active DESC, bill DESC) = 1
), steps AS (
    SELECT *, lag(active) OVER timeline AS was_active, lead(changed_at, 1, 'infinity') OVER timeline AS valid_to,
           lag(bill * active::INT, 1, 0) OVER timeline AS paid
    FROM counted
    WINDOW timeline AS (PARTITION BY customerid ORDER BY changed_at, update_id)
), movements AS (
    SELECT date_trunc('month', changed_at)::DATE AS month_start,
           coalesce(sum(bill) FILTER (was_active IS NULL), 0) AS new,
           coalesce(sum(bill) FILTER (active AND NOT was_active), 0) AS won_back,
           coalesce(sum(bill - paid) FILTER (was_active AND bill > paid AND (active OR paid = 0)), 0) AS raised,
           coalesce(sum(bill - paid) FILTER (active AND bill < paid), 0) AS lowered,
           coalesce(-sum(if(paid > 0, paid, bill)) FILTER (NOT active AND was_active IS NOT false), 0) AS lost
    FROM steps
    WHERE update_id IS NOT NULL
    GROUP BY month_start
), balances AS (
    SELECT day, coalesce(sum(bill) FILTER (active), 0) AS revenue
    FROM (SELECT DISTINCT unnest([month_start, month_start + INTERVAL 1 MONTH]) AS day FROM movements)
    LEFT JOIN steps ON changed_at < day AND day <= valid_to
    GROUP BY day
)
SELECT month_start, opening.revenue AS opening_revenue, new, won_back, raised, lowered, lost,
       closing.revenue AS closing_revenue
FROM movements
JOIN balances opening ON opening.day = month_start
JOIN balances closing ON closing.day = month_start + INTERVAL 1 MONTH
