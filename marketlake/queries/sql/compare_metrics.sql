SELECT request_id, position, ticker, mean_return, volatility, latest_close,
    coalesce(news_rows, 0) AS total_news
FROM requested_tickers LEFT JOIN price_metrics USING (ticker) LEFT JOIN news_totals USING (ticker)
