SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY recency)::INT AS position,
    date, headline, url, source, sentiment, sentiment_label
FROM news_headlines
WHERE date BETWEEN '2025-01-01' AND '2025-06-27'
QUALIFY position <= 50
