SELECT ticker, row_number() OVER (ORDER BY ticker)::INT AS position, count(*) AS ohlcv_rows,
    count(*) OVER () AS total_matches
FROM daily_prices
WHERE contains(ticker, 'D')
GROUP BY ticker
QUALIFY position <= 60
