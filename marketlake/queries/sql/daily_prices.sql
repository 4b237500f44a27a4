SELECT date, ticker, source, max(open) AS open, max(high) AS high, min(low) AS low,
    max(close) AS close, try_cast(sum(volume) AS BIGINT) AS volume
FROM typed_records
WHERE kind = 'daily' AND date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL
GROUP BY ALL
