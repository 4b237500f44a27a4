SELECT source_type, position, source, external_id, ticker,
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
        THEN try_cast(date AS DATE) END AS date,
    open, high, low, close, volume, headline, ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY source_type
        ORDER BY date DESC, ticker NULLS FIRST, source, external_id, open NULLS FIRST,
            high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST,
            headline NULLS FIRST, ingested_at NULLS FIRST)::INT AS position
    FROM silver_records)
WHERE position <= 300
