-- Failures of the raw table on each audit check.
WITH raw AS (
    SELECT *,
           CASE WHEN regexp_full_match(totalcharges, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(TRY_CAST(totalcharges AS DOUBLE))
                THEN TRY_CAST(totalcharges AS DOUBLE) END AS total
    FROM subscriber_bronze
), failures(check_name, n_failed) AS (
    SELECT 'missing_field', (SELECT count(*) FROM raw) - count(*) FROM subscriber_bronze
    WHERE trim(COLUMNS(*)::VARCHAR, ' ') <> '' AND NOT isnan(monthlycharges)
    UNION ALL SELECT 'missing_id', count(*) FROM raw WHERE coalesce(trim(customerid, ' '), '') = ''
    UNION ALL SELECT 'total_not_number', count(*) FROM raw WHERE total IS NULL
    UNION ALL SELECT 'total_unexplained', count(*) FROM raw WHERE total IS NULL AND tenure IS DISTINCT FROM 0
    UNION ALL SELECT 'bad_label', count(*) FROM raw WHERE churn IS NULL OR churn NOT IN ('Yes', 'No')
    UNION ALL SELECT 'bad_senior_flag', count(*) FROM raw WHERE seniorcitizen IS NULL OR seniorcitizen NOT IN (0, 1)
    UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM raw) - count(*) FROM (SELECT DISTINCT * FROM raw)
    UNION ALL SELECT 'repeated_id', count(*) - count(DISTINCT customerid) FROM raw WHERE trim(customerid, ' ') <> ''
), sized AS (
    SELECT check_name, (SELECT count(*) FROM raw) AS n_rows, n_failed FROM failures
)
SELECT *, coalesce(n_failed / nullif(n_rows, 0), 0) AS failed_share, n_failed = 0 AS passed
FROM sized
