SELECT ingest_date, column_name, count(*) FILTER (is_null) AS null_count, count(*) AS records
FROM (
    SELECT ingest_date,
        unnest(['source', 'source_type', 'ticker', 'date', 'close', 'volume', 'headline'])
            AS column_name,
        unnest([source IS NULL, source_type IS NULL, ticker IS NULL, date IS NULL, close IS NULL,
            volume IS NULL, headline IS NULL]) AS is_null
    FROM bronze_scan)
GROUP BY ALL
