SELECT *, price_rows / sum(price_rows) OVER () * 100 AS share_pct
FROM (
    SELECT source, row_number() OVER (ORDER BY count(*) DESC, source)::INT AS rank,
        count(*) AS price_rows, count(DISTINCT ticker) AS tickers
    FROM daily_prices GROUP BY source QUALIFY rank <= 12)
