-- Each remaining customer's expected stay within 60 months, from the monthly hazards of their peers.
WITH remaining AS (
    SELECT customerid, contract, tenure, monthlycharges FROM subscriber_bronze
    WHERE tenure >= 0 AND isfinite(monthlycharges) AND monthlycharges > 0 AND churn IS DISTINCT FROM 'Yes'
), history AS (
    SELECT contract, tenure, count(*) AS n, sum(churn) AS n_churned FROM subscriber_silver WHERE tenure >= 0 GROUP BY ALL
), months AS (
    SELECT *, coalesce(contract IN (SELECT contract FROM history), false) AS has_own_peers,
           tenure + unnest(range(1, 61)) AS month
    FROM (SELECT DISTINCT contract, tenure FROM remaining)
), hazards AS (
    SELECT m.contract, m.tenure, month, coalesce(sum(n_churned) FILTER (h.tenure = month) / sum(n), 0) AS hazard
    FROM months m LEFT JOIN history h ON h.tenure >= month AND (NOT has_own_peers OR h.contract = m.contract)
    GROUP BY ALL
), chances AS (
    SELECT contract, tenure, product(1 - hazard) OVER (PARTITION BY contract, tenure ORDER BY month) AS stays FROM hazards
), expected AS (
    SELECT contract, tenure, sum(stays) AS expected_months FROM chances GROUP BY ALL
)
SELECT r.*, expected_months, expected_months * monthlycharges AS lifetime_value
FROM remaining r JOIN expected e ON r.contract IS NOT DISTINCT FROM e.contract AND r.tenure = e.tenure
