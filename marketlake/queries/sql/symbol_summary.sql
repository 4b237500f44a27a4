WITH priced AS (
    SELECT ticker, first(close ORDER BY place) AS last_close,
        first(close ORDER BY date, source) AS first_close, count(*) AS bars,
        min(date) AS first_date, max(date) AS last_date, list_sort(list(DISTINCT source)) AS sources
    FROM ranked_prices WHERE place <= 8000 GROUP BY ALL),
reported AS (
    SELECT ticker, count(*) AS headlines,
        (round(avg((sentiment * 10000)::BIGINT)) / 10000)::DECIMAL(6, 4) AS avg_sentiment
    FROM news_headlines WHERE recency <= 200 GROUP BY ALL)
SELECT ticker, last_close,
    (last_close - first_close) / nullif(first_close, 0) * 100 AS total_return_pct,
    bars, first_date, last_date, sources, coalesce(headlines, 0) AS headlines, avg_sentiment
FROM priced LEFT JOIN reported USING (ticker)
