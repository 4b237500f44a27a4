SELECT ticker, row_number() OVER (ORDER BY count(*) DESC, ticker)::INT AS rank,
    count(*) AS price_rows
FROM daily_prices
GROUP BY ticker
QUALIFY rank <= 40
