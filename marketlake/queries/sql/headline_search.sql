SELECT * FROM news_headlines
WHERE sentiment_label = 'negative' AND date BETWEEN '2025-03-01' AND '2025-06-20'
    AND contains(lower(headline), 'after')
