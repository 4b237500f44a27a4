SELECT table_name, count(*) FILTER (NOT overflows) AS row_count,
    count(*) FILTER (overflows) AS rejected_count,
    count(DISTINCT ticker) FILTER (NOT overflows) AS tickers,
    min(date) FILTER (NOT overflows) AS first_date, max(date) FILTER (NOT overflows) AS last_date
FROM (
    SELECT unnest(['daily_prices', 'daily_returns', 'top_movers', 'rolling_volatility_7d',
        'news_volume_per_coin', 'news_headlines', 'news_sentiment_daily', 'intraday_prices',
        'silver_sample']) AS table_name
    WHERE EXISTS (FROM silver_records))
LEFT JOIN gold_rows USING (table_name)
GROUP BY ALL
