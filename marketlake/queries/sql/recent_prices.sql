SELECT ticker, place::INT AS recency, date, source, close, volume
FROM ranked_prices
WHERE place <= 90
