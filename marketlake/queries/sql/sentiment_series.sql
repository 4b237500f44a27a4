SELECT row_number() OVER (PARTITION BY ticker ORDER BY date)::INT AS position, *
FROM (
    SELECT * FROM news_sentiment_daily
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 365)
