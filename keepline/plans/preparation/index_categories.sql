-- Raw categories numbered by their frequency among the cleaned customers.
WITH ranked AS (
    SELECT name, value, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) - 1 AS number
    FROM (SELECT * EXCLUDE (customerid, tenure, monthlycharges, totalcharges, churn) FROM subscriber_silver)
    UNPIVOT (value FOR name IN (COLUMNS(*)))
    GROUP BY name, value
), records AS (
    SELECT row_number() OVER () AS row_no, * REPLACE (if(seniorcitizen = 1, 'Yes', 'No') AS seniorcitizen)
    FROM subscriber_bronze
), cells AS (
    SELECT row_no, customerid, name, value FROM records
    UNPIVOT INCLUDE NULLS (value FOR name IN (
        gender, seniorcitizen, partner, dependents, phoneservice, multiplelines, internetservice,
        onlinesecurity, onlinebackup, techsupport, contract, paperlessbilling))
), numbered AS (
    SELECT row_no, customerid, name,
           coalesce(number, (SELECT count(*) FROM ranked known WHERE known.name = cells.name))::INTEGER AS number
    FROM cells LEFT JOIN ranked USING (name, value)
)
SELECT customerid,
       max(number) FILTER (name = 'gender') AS gender_index,
       max(number) FILTER (name = 'seniorcitizen') AS seniorcitizen_index,
       max(number) FILTER (name = 'partner') AS partner_index,
       max(number) FILTER (name = 'dependents') AS dependents_index,
       max(number) FILTER (name = 'phoneservice') AS phoneservice_index,
       max(number) FILTER (name = 'multiplelines') AS multiplelines_index,
       max(number) FILTER (name = 'internetservice') AS internetservice_index,
       max(number) FILTER (name = 'onlinesecurity') AS onlinesecurity_index,
       max(number) FILTER (name = 'onlinebackup') AS onlinebackup_index,
       max(number) FILTER (name = 'techsupport') AS techsupport_index,
       max(number) FILTER (name = 'contract') AS contract_index,
       max(number) FILTER (name = 'paperlessbilling') AS paperlessbilling_index
FROM numbered
GROUP BY row_no, customerid
