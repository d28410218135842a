-- Count, mean, deviation and range per raw column.
WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM subscriber_bronze)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT column_name,
           column_name IN ('seniorcitizen', 'tenure', 'monthlycharges', 'totalcharges') AS is_number,
           CASE WHEN NOT is_number THEN value END AS text,
           CASE WHEN is_number AND regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(TRY_CAST(value AS DOUBLE))
                THEN TRY_CAST(value AS DOUBLE) END AS number
    FROM cells
)
SELECT column_name, count(text) + count(number) AS n_values, avg(number) AS mean, stddev_samp(number) AS stddev,
       min(number) AS min_number, max(number) AS max_number, min(text) AS min_text, max(text) AS max_text
FROM (DESCRIBE subscriber_bronze) LEFT JOIN typed USING (column_name)
GROUP BY column_name
