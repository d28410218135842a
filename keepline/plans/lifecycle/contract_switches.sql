-- Moves between listed contract types, and how many of the movers have churned by their newest update of any kind.
WITH records AS (
    SELECT * FROM subscriber_updates WHERE customerid IS NOT NULL AND NOT is_delete
), readable AS (
    SELECT * FROM records
    WHERE contract IN (SELECT allowed_value FROM category_codes WHERE field_name = 'contract')
    QUALIFY row_number() OVER (PARTITION BY customerid, changed_at ORDER BY update_id DESC) = 1
), steps AS (
    SELECT customerid, lag(contract) OVER (PARTITION BY customerid ORDER BY changed_at) AS from_contract,
           contract AS to_contract
    FROM readable
), statuses AS (
    SELECT customerid, churn FROM records
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT from_contract, to_contract, count(*) AS n_switches, count(DISTINCT customerid) AS n_customers,
       count(DISTINCT customerid) FILTER (churn = 'Yes') AS n_churned, n_churned / n_customers AS churn_rate
FROM steps JOIN statuses USING (customerid)
WHERE from_contract <> to_contract
GROUP BY from_contract, to_contract
