SELECT * EXCLUDE (line, corrupt), IF(corrupt, line, NULL) AS raw_line
FROM parsed_lines SEMI JOIN (
    SELECT * FROM bronze_lines
    QUALIFY row_number() OVER (PARTITION BY feed, ingest_date, file_name ORDER BY line_no) <= 25
) USING (feed, ingest_date, file_name, line_no)
