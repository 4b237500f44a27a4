-- Scores are averaged as whole ten-thousandths, in which a half is exact.
SELECT date, ticker,
    (round(avg((sentiment * 10000)::BIGINT)) / 10000)::DECIMAL(6, 4) AS avg_sentiment,
    count(*) AS headline_count, count(*) FILTER (sentiment > 0.15) AS positive_count,
    count(*) FILTER (sentiment < -0.15) AS negative_count, return_pct
FROM news_headlines LEFT JOIN daily_returns USING (date, ticker)
GROUP BY ALL
