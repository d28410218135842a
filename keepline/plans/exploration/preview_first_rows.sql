-- The ten customers with the smallest ids.
SELECT (row_number() OVER (ORDER BY customerid))::INTEGER AS position, *
FROM subscriber_silver
ORDER BY customerid
LIMIT 10
