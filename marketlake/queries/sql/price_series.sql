SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY place DESC)::INT AS position,
    date, source, open, high, low, close, volume
FROM ranked_prices
WHERE place <= 1000
