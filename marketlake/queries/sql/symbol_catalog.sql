SELECT ticker, source, count(*) AS ohlcv_rows, min(date) AS first_date, max(date) AS last_date,
    last(close ORDER BY date) AS latest_close, coalesce(max(news_rows), 0) AS news_rows
FROM daily_prices LEFT JOIN news_totals USING (ticker)
GROUP BY ALL
