-- One row per raw record, field and rule that it breaks.
WITH cells AS (
    SELECT * FROM (
        SELECT customerid AS id, tenure AS months, phoneservice AS phone, internetservice AS internet,
               COLUMNS(*)::VARCHAR
        FROM subscriber_bronze
    ) UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (id, months, phone, internet))))
)
SELECT id AS customerid, field_name, 'missing' AS rule_name FROM cells
WHERE (value IS NULL AND field_name <> 'totalcharges') OR (field_name = 'customerid' AND trim(value, ' ') = '')
UNION ALL
SELECT id, field_name, 'not_allowed' FROM cells
WHERE (field_name = 'seniorcitizen' AND value NOT IN ('0', '1'))
   OR (value IS NOT NULL AND field_name IN (SELECT field_name FROM category_codes)
       AND NOT EXISTS (FROM category_codes c WHERE c.field_name = cells.field_name AND allowed_value = value))
UNION ALL
SELECT id, field_name, 'out_of_range' FROM cells
WHERE field_name IN ('tenure', 'monthlycharges')
  AND (TRY_CAST(value AS DOUBLE) < 0 OR NOT isfinite(TRY_CAST(value AS DOUBLE)))
UNION ALL
SELECT id, field_name, 'not_a_number' FROM cells
WHERE field_name = 'totalcharges' AND months > 0
  AND (regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
       AND isfinite(TRY_CAST(value AS DOUBLE))) IS NOT TRUE
UNION ALL
SELECT id, field_name, 'inconsistent' FROM cells
WHERE value = 'Yes' AND 'No' = CASE
    WHEN field_name = 'multiplelines' THEN phone
    WHEN field_name IN ('onlinesecurity', 'onlinebackup', 'deviceprotection', 'techsupport', 'streamingtv',
                        'streamingmovies') THEN internet END
