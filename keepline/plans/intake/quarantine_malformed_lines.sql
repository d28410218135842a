-- Lines of successful downloads that are no record, with the first reason that applies.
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
)
SELECT line_id, file_id,
       CASE WHEN line_text = '' THEN 'empty_line'
            WHEN line_text = header_line THEN 'repeated_header'
            WHEN fields IS NULL OR header IS NULL THEN 'bad_quoting'
            WHEN len(fields) < len(header) THEN 'too_few_fields'
            WHEN len(fields) > len(header) OR header_line = '' THEN 'too_many_fields' END AS reason,
       line_text
FROM lines JOIN headers USING (file_id)
WHERE reason IS NOT NULL
