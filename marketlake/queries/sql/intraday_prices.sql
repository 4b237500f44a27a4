SELECT ticker, instant AS ts, "interval", max(date) AS date, max(open) AS open, max(high) AS high,
    min(low) AS low, max(close) AS close, max(volume) AS volume
FROM typed_records
WHERE kind = 'intraday' AND ticker IS NOT NULL AND "interval" IS NOT NULL
    AND instant IS NOT NULL AND close IS NOT NULL
GROUP BY ticker, instant, "interval"
