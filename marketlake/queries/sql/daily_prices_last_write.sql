SELECT date, ticker, source, open, high, low, close, volume,
    count(*) OVER (PARTITION BY date, ticker, source) AS versions
FROM typed_records
WHERE kind = 'daily' AND date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY date, ticker, source
    ORDER BY ingested_at DESC NULLS LAST, close DESC, open DESC NULLS LAST, high DESC NULLS LAST,
        low DESC NULLS LAST, volume DESC NULLS LAST) = 1
