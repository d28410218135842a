-- Normalised header names of each successful download against the expected record fields.
WITH split AS (
    SELECT file_id, header_line,
           CASE WHEN regexp_full_match(header_line || ',', '(("([^"]|"")*"|[^",]*),)*')
                THEN [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
                      FOR f IN regexp_extract_all(header_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM extract_files WHERE http_status < 400
), named AS (
    SELECT file_id,
           CASE WHEN header_line = '' OR fields IS NULL THEN []
                ELSE [replace(lower(trim(f, ' ')), ' ', '_') FOR f IN fields] END AS column_names,
           ['customerid', 'gender', 'seniorcitizen', 'partner', 'dependents', 'tenure', 'phoneservice',
            'multiplelines', 'internetservice', 'onlinesecurity', 'onlinebackup', 'deviceprotection',
            'techsupport', 'streamingtv', 'streamingmovies', 'contract', 'paperlessbilling', 'paymentmethod',
            'monthlycharges', 'totalcharges', 'churn'] AS expected
    FROM split
)
SELECT file_id, column_names,
       list_sort([n FOR n IN expected IF NOT list_contains(column_names, n)]) AS missing_names,
       list_sort(list_distinct([n FOR n IN column_names IF NOT list_contains(expected, n)])) AS extra_names,
       list_sort(list_distinct([n FOR n, i IN column_names IF list_position(column_names, n) < i])) AS repeated_names,
       list_has_all(column_names, expected) AND list_unique(column_names) = len(column_names) AS usable
FROM named
