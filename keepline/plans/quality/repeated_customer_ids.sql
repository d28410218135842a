-- Ids on several raw records, and the columns in which those differ.
WITH repeated AS (
    SELECT customerid, count(*) AS n_rows, count(DISTINCT record) AS n_versions
    FROM subscriber_bronze AS record
    WHERE customerid IS NOT NULL
    GROUP BY customerid
    HAVING count(*) > 1
), differing AS (
    SELECT customerid, column_name
    FROM (SELECT COLUMNS(*)::VARCHAR FROM subscriber_bronze)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE customerid)))
    GROUP BY customerid, column_name
    HAVING count(DISTINCT [value]) > 1
)
SELECT customerid, n_rows, n_versions,
       coalesce(list(column_name ORDER BY column_name) FILTER (column_name IS NOT NULL), []) AS differing_fields
FROM repeated LEFT JOIN differing USING (customerid)
GROUP BY customerid, n_rows, n_versions
