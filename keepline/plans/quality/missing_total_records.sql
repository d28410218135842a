-- Raw records whose total charges are no finite decimal.
SELECT customerid, tenure, monthlycharges, totalcharges AS raw_total,
       CASE WHEN totalcharges IS NULL THEN 'absent'
            WHEN trim(totalcharges, ' ') = '' THEN 'blank'
            ELSE 'unreadable' END AS cause,
       coalesce(tenure = 0, false) AS just_joined
FROM subscriber_bronze
WHERE CASE WHEN regexp_full_match(totalcharges, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(totalcharges AS DOUBLE))
           THEN TRY_CAST(totalcharges AS DOUBLE) END IS NULL
