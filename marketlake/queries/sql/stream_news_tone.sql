SELECT date, ticker,
    (round(avg((sentiment * 10000)::BIGINT)) / 10000)::DECIMAL(6, 4) AS avg_sentiment,
    count(*) AS headline_count, count(*) FILTER (sentiment > 0.15) AS positive_count,
    count(*) FILTER (sentiment < -0.15) AS negative_count
FROM typed_records LEFT JOIN headline_sentiment USING (headline)
WHERE kind = 'news' AND date IS NOT NULL AND ticker IS NOT NULL
GROUP BY ALL
