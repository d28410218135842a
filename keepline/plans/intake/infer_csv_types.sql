-- The narrowest type that fits all values of each download's columns.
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
), cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS position, nullif(unnest(fields), '') AS value
    FROM lines JOIN headers USING (file_id)
    WHERE line_text <> header_line AND len(fields) = len(header)
), names AS (
    SELECT file_id, generate_subscripts(header, 1) AS position, unnest(header) AS column_name
    FROM headers WHERE header_line <> ''
)
SELECT file_id, position::INTEGER AS position, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(value SIMILAR TO '[+-]?[0-9]+') AND count(TRY_CAST(value AS INTEGER)) = count(value)
                THEN 'int'
            WHEN bool_and(value SIMILAR TO '[+-]?[0-9]+') AND count(TRY_CAST(value AS BIGINT)) = count(value)
                THEN 'bigint'
            WHEN bool_and(value SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' OR trim(value, ' ') = 'NaN')
                THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS n_values
FROM names LEFT JOIN cells USING (file_id, position)
GROUP BY file_id, names.position, column_name
