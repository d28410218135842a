-- Profiles of at least 5% of the customers and twice the churn, grown one condition at a time.
-- Sets of customers are bit strings in id order.
WITH RECURSIVE cells AS (
    SELECT customerid, churn, attribute, value
    FROM subscriber_silver
    UNPIVOT INCLUDE NULLS (
        value FOR attribute IN (COLUMNS(* EXCLUDE (customerid, tenure, monthlycharges, totalcharges, churn)))
    )
), conditions AS (
    SELECT attribute, attribute || '=' || wanted AS condition, count(*) AS n_all, sum(churn) AS n_all_churned,
           string_agg((value IS NOT DISTINCT FROM wanted)::INTEGER, '' ORDER BY customerid)::BIT AS members,
           string_agg(churn, '' ORDER BY customerid)::BIT AS churners
    FROM cells JOIN (SELECT DISTINCT attribute, value AS wanted FROM cells WHERE value IS NOT NULL) USING (attribute)
    GROUP BY attribute, wanted
    HAVING 20 * count(*) FILTER (value = wanted) >= count(*)
), profiles AS (
    SELECT attribute, [condition] AS profile, n_all, n_all_churned, members, churners FROM conditions
    UNION ALL
    SELECT c.attribute, list_append(profile, condition), c.n_all, c.n_all_churned, p.members & c.members, c.churners
    FROM profiles p JOIN conditions c ON c.attribute > p.attribute
    WHERE 20 * bit_count(p.members & c.members) >= c.n_all
)
SELECT profile, bit_count(members)::BIGINT AS n_customers, bit_count(members & churners)::BIGINT AS n_churned,
       n_churned / n_customers AS churn_rate, churn_rate / (n_all_churned / n_all) AS lift
FROM profiles
WHERE n_all_churned > 0 AND n_churned * n_all >= 2 * n_all_churned * n_customers
