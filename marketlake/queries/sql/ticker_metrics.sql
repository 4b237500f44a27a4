SELECT ticker, mean_return, volatility, latest_close, coalesce(news_rows, 0) AS total_news
FROM price_metrics FULL JOIN news_totals USING (ticker)
