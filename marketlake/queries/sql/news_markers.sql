SELECT ticker, date, count(*) AS headline_count,
    (round(avg((sentiment * 10000)::BIGINT)) / 10000)::DECIMAL(6, 4) AS avg_sentiment,
    CASE WHEN count(sentiment) = 0 THEN 'unscored'
        WHEN sum(sentiment) > 0.15 * count(sentiment) THEN 'positive'
        WHEN sum(sentiment) < -0.15 * count(sentiment) THEN 'negative' ELSE 'neutral' END AS tone,
    IF(count(*) = 1, left(min(headline), 40), count(*) || ' news') AS label
FROM news_headlines SEMI JOIN trailing_range_bars USING (ticker, date)
GROUP BY ALL
