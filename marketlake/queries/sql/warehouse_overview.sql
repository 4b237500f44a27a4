SELECT count(DISTINCT ticker) AS tickers, count(DISTINCT date) AS trading_days,
    min(date) AS first_date, max(date) AS last_date
FROM daily_prices
