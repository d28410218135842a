-- Raw records with stripped text, upper-case ids and the code list's spellings.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM subscriber_bronze
), stripped AS (
    SELECT row_no, field_name,
           nullif(regexp_replace(text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '') AS value,
           translate(value, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
    FROM (SELECT * EXCLUDE (seniorcitizen, tenure, monthlycharges) FROM numbered)
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE row_no)))
), spellings AS (
    SELECT field_name, min(allowed_value) AS spelling,
           translate(allowed_value, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded
    FROM category_codes
    GROUP BY ALL
), tidied AS (
    SELECT row_no,
           map(list(field_name), list(coalesce(spelling, if(field_name = 'customerid', folded, value)))) AS tidy
    FROM stripped LEFT JOIN spellings USING (field_name, folded)
    GROUP BY row_no
)
SELECT tidy['customerid'] AS customerid,
       tidy['gender'] AS gender,
       seniorcitizen,
       tidy['partner'] AS partner,
       tidy['dependents'] AS dependents,
       tenure,
       tidy['phoneservice'] AS phoneservice,
       tidy['multiplelines'] AS multiplelines,
       tidy['internetservice'] AS internetservice,
       tidy['onlinesecurity'] AS onlinesecurity,
       tidy['onlinebackup'] AS onlinebackup,
       tidy['deviceprotection'] AS deviceprotection,
       tidy['techsupport'] AS techsupport,
       tidy['streamingtv'] AS streamingtv,
       tidy['streamingmovies'] AS streamingmovies,
       tidy['contract'] AS contract,
       tidy['paperlessbilling'] AS paperlessbilling,
       tidy['paymentmethod'] AS paymentmethod,
       monthlycharges,
       tidy['totalcharges'] AS totalcharges,
       tidy['churn'] AS churn
FROM numbered JOIN tidied USING (row_no)
