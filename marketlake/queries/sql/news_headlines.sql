SELECT * FROM served_headlines JOIN headline_sentiment USING (headline)
