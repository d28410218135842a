-- The well-formed lines of usable downloads, with fields picked by header name.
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
)
SELECT line_id, file_id,
       nullif(fields[list_position(names, 'customerid')], '') AS customerid,
       nullif(fields[list_position(names, 'gender')], '') AS gender,
       nullif(fields[list_position(names, 'seniorcitizen')], '') AS seniorcitizen,
       nullif(fields[list_position(names, 'partner')], '') AS partner,
       nullif(fields[list_position(names, 'dependents')], '') AS dependents,
       nullif(fields[list_position(names, 'tenure')], '') AS tenure,
       nullif(fields[list_position(names, 'phoneservice')], '') AS phoneservice,
       nullif(fields[list_position(names, 'multiplelines')], '') AS multiplelines,
       nullif(fields[list_position(names, 'internetservice')], '') AS internetservice,
       nullif(fields[list_position(names, 'onlinesecurity')], '') AS onlinesecurity,
       nullif(fields[list_position(names, 'onlinebackup')], '') AS onlinebackup,
       nullif(fields[list_position(names, 'deviceprotection')], '') AS deviceprotection,
       nullif(fields[list_position(names, 'techsupport')], '') AS techsupport,
       nullif(fields[list_position(names, 'streamingtv')], '') AS streamingtv,
       nullif(fields[list_position(names, 'streamingmovies')], '') AS streamingmovies,
       nullif(fields[list_position(names, 'contract')], '') AS contract,
       nullif(fields[list_position(names, 'paperlessbilling')], '') AS paperlessbilling,
       nullif(fields[list_position(names, 'paymentmethod')], '') AS paymentmethod,
       nullif(fields[list_position(names, 'monthlycharges')], '') AS monthlycharges,
       nullif(fields[list_position(names, 'totalcharges')], '') AS totalcharges,
       nullif(fields[list_position(names, 'churn')], '') AS churn
FROM lines JOIN named USING (file_id)
WHERE line_text <> header_line AND len(fields) = len(names) AND list_unique(names) = len(names)
  AND list_has_all(names, [
      'customerid', 'gender', 'seniorcitizen', 'partner', 'dependents', 'tenure', 'phoneservice',
      'multiplelines', 'internetservice', 'onlinesecurity', 'onlinebackup', 'deviceprotection', 'techsupport',
      'streamingtv', 'streamingmovies', 'contract', 'paperlessbilling', 'paymentmethod', 'monthlycharges',
      'totalcharges', 'churn'])
