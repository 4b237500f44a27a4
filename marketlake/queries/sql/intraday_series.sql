SELECT ticker, "interval",
    row_number() OVER (PARTITION BY ticker, "interval" ORDER BY ts)::INT AS position,
    ts, date, open, high, low, close, volume
FROM (
    SELECT * FROM intraday_prices WHERE "interval" IN ('1m', '5m', '15m', '1h')
    QUALIFY row_number() OVER (PARTITION BY ticker, "interval" ORDER BY ts DESC) <= 5000)
