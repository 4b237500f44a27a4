SELECT ticker, date, avg_sentiment, headline_count, lead(date) OVER news_days AS next_date,
    lead(return_pct) OVER news_days AS next_return_pct
FROM news_sentiment_daily
WINDOW news_days AS (PARTITION BY ticker ORDER BY date)
QUALIFY avg_sentiment IS NOT NULL AND next_return_pct IS NOT NULL
