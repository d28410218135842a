-- Frequency of every value of the raw category columns.
SELECT column_name, value, count(*) AS n_rows, count(*) / (SELECT count(*) FROM subscriber_bronze) AS share
FROM (SELECT * EXCLUDE (customerid, seniorcitizen, tenure, monthlycharges, totalcharges) FROM subscriber_bronze)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, value
