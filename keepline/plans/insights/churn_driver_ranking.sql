-- Chi-square, Cramér's V and mutual information of each attribute with churn.
WITH labelled AS (
    SELECT attribute, value, churn, unnest([0, 1]) AS label
    FROM subscriber_silver
    UNPIVOT INCLUDE NULLS (
        value FOR attribute IN (COLUMNS(* EXCLUDE (customerid, tenure, monthlycharges, totalcharges, churn)))
    )
), cells AS (
    SELECT attribute, value, label, count(*) FILTER (churn = label) AS observed, count(*) AS with_value
    FROM labelled
    GROUP BY attribute, value, label
), compared AS (
    SELECT *, sum(observed) OVER (PARTITION BY attribute) AS n,
           with_value * sum(observed) OVER (PARTITION BY attribute, label) / n AS expected
    FROM cells
), strengths AS (
    SELECT attribute, count(*) // 2 AS n_values,
           sum((observed - expected) ** 2 / nullif(expected, 0)) AS chi_square,
           sqrt(chi_square / n) AS cramers_v,
           sum(CASE WHEN observed > 0 THEN observed / n * log2(observed / expected) END) AS mutual_information
    FROM compared
    GROUP BY attribute, n
)
SELECT *, (row_number() OVER (ORDER BY round(chi_square, 6) DESC, attribute))::INTEGER AS driver_rank
FROM strengths
