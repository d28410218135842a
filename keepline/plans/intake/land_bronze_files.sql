-- Lines and bytes of each file name's newest successful download.
WITH landed AS (
    SELECT * FROM extract_files
    WHERE http_status < 400
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at DESC, file_id DESC) = 1
)
SELECT file_name, file_id, count(line_id) AS n_lines,
       (strlen(header_line) + 1 + coalesce(sum(strlen(line_text) + 1), 0))::BIGINT AS n_bytes
FROM landed LEFT JOIN extract_lines USING (file_id)
GROUP BY file_name, file_id, header_line
