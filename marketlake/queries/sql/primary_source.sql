SELECT ticker, source, count(*) AS price_rows, min(date) AS first_date, max(date) AS last_date,
    count(*) OVER (PARTITION BY ticker) AS source_count
FROM daily_prices
GROUP BY ticker, source
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY count(*) DESC, source) = 1
