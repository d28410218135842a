-- Nulls, NaNs, blanks and unreadable numbers per raw column.
WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM subscriber_bronze)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT column_name,
           (SELECT count(*) FROM subscriber_bronze) AS n_rows,
           (SELECT count(*) FROM subscriber_bronze) - count(value) AS n_null,
           count(*) FILTER (column_name = 'monthlycharges' AND isnan(TRY_CAST(value AS DOUBLE))) AS n_nan,
           count(*) FILTER (trim(value, ' ') = '') AS n_blank,
           count(*) FILTER (
               column_name = 'totalcharges' AND trim(value, ' ') <> ''
               AND (regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(TRY_CAST(value AS DOUBLE))) IS NOT TRUE
           ) AS n_unreadable
    FROM (DESCRIBE subscriber_bronze) LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT *, coalesce((n_null + n_nan + n_blank + n_unreadable) / nullif(n_rows, 0), 0) AS missing_share
FROM counted
