SELECT ticker, date, source, open, high, low, close, coalesce(volume, 0) AS volume,
    IF(close >= open, 'up', 'down') AS direction
FROM daily_prices
QUALIFY date >= max(date) OVER (PARTITION BY ticker) - 365
