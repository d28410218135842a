-- Loaded and quarantined lines per successful download.
WITH headers AS (
    SELECT file_id, header_line,
           CASE WHEN regexp_full_match(header_line || ',', '(("([^"]|"")*"|[^",]*),)*')
                THEN [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
                      FOR f IN regexp_extract_all(header_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS header
    FROM extract_files WHERE http_status < 400
), lines AS (
    SELECT line_id, file_id, line_text,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
                THEN [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
                      FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM extract_lines
), named AS (
    SELECT *, [replace(lower(trim(f, ' ')), ' ', '_') FOR f IN header] AS names FROM headers
), judged AS (
    SELECT file_id, fields[list_position(names, 'churn')] AS churn,
           line_text <> header_line AND len(fields) = len(names) AND list_unique(names) = len(names)
           AND list_has_all(names, [
               'customerid', 'gender', 'seniorcitizen', 'partner', 'dependents', 'tenure', 'phoneservice',
               'multiplelines', 'internetservice', 'onlinesecurity', 'onlinebackup', 'deviceprotection',
               'techsupport', 'streamingtv', 'streamingmovies', 'contract', 'paperlessbilling', 'paymentmethod',
               'monthlycharges', 'totalcharges', 'churn']) AS loaded
    FROM lines JOIN named USING (file_id)
)
SELECT file_id,
       count(*) FILTER (loaded) AS n_loaded,
       count(*) FILTER (loaded IS NOT TRUE) AS n_quarantined,
       count(*) FILTER (loaded AND churn = 'Yes') AS n_churned
FROM judged
GROUP BY file_id
