WITH strongest AS (
    SELECT date, ticker, first(headline ORDER BY abs(sentiment) DESC, recency) AS top_headline
    FROM news_headlines WHERE sentiment IS NOT NULL GROUP BY ALL)
SELECT movers.*, volatility, coalesce(volume.headline_count, 0) AS headline_count, avg_sentiment,
    top_headline
FROM top_movers AS movers
LEFT JOIN rolling_volatility_7d USING (date, ticker)
LEFT JOIN news_volume_per_coin AS volume USING (date, ticker)
LEFT JOIN news_sentiment_daily USING (date, ticker)
LEFT JOIN strongest USING (date, ticker)
