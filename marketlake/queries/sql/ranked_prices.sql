SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC, source) AS place
FROM daily_prices
