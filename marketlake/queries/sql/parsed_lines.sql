SELECT feed, ingest_date, file_name, line_no, line,
    record ->> 'source' AS source, record ->> 'source_type' AS source_type,
    record ->> 'external_id' AS external_id, record ->> 'ticker' AS ticker,
    record ->> 'date' AS date, record ->> 'ts' AS ts, record ->> 'interval' AS "interval",
    try_cast((record -> 'open')::VARCHAR AS DOUBLE) AS open,
    try_cast((record -> 'high')::VARCHAR AS DOUBLE) AS high,
    try_cast((record -> 'low')::VARCHAR AS DOUBLE) AS low,
    try_cast((record -> 'close')::VARCHAR AS DOUBLE) AS close,
    try_cast(regexp_extract((record -> 'volume')::VARCHAR, '^-?\d+$') AS BIGINT) AS volume,
    record ->> 'headline' AS headline, record ->> 'url' AS url,
    record ->> 'publisher' AS publisher, record ->> 'ingested_at' AS ingested_at,
    record IS NULL AS corrupt
FROM (
    SELECT *, try_cast(IF(regexp_matches(line, '^\s*\{'), line, NULL) AS JSON) AS record
    FROM bronze_lines WHERE regexp_matches(line, '[^\s\p{Z}]'))
