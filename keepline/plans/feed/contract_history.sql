-- Periods in which a customer's contract, internet service and payment method stayed the same.
WITH counted AS (
    SELECT customerid, changed_at, is_delete, contract, internetservice, paymentmethod,
           (is_delete, contract, internetservice, paymentmethod) AS state
    FROM subscriber_updates
    WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid, changed_at ORDER BY update_id DESC) = 1
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY customerid ORDER BY changed_at) AS opens FROM counted
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customerid ORDER BY changed_at) AS period FROM marked
)
SELECT customerid, min(changed_at) AS valid_from,
       lead(min(changed_at)) OVER (PARTITION BY customerid ORDER BY period) AS valid_to,
       contract, internetservice, paymentmethod, count(*) AS n_updates
FROM numbered
GROUP BY customerid, period, is_delete, contract, internetservice, paymentmethod
QUALIFY NOT is_delete
