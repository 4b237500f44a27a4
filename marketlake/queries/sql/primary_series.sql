SELECT date, ticker, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous
FROM daily_prices JOIN primary_source USING (ticker, source)
