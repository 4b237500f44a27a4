WITH series AS (
    SELECT *, max(ts) OVER (PARTITION BY ticker, "interval") AS last_ts FROM intraday_prices),
ranges (range_name, days, sizes) AS (VALUES
    ('1D', 1, ['1m', '5m', '15m']), ('5D', 5, ['1m', '5m', '15m', '1h']),
    ('1M', 31, ['5m', '15m', '1h']), ('3M', 92, ['1h']), ('6M', 183, ['1h']),
    ('YTD', NULL, ['1h']), ('1Y', 365, ['1h']))
SELECT ticker, "interval", range_name, ts, open, high, low, close, coalesce(volume, 0) AS volume,
    CASE WHEN close >= open THEN 'up' ELSE 'down' END AS direction
FROM series JOIN (SELECT *, unnest(sizes) AS "interval" FROM ranges) USING ("interval")
WHERE CASE range_name WHEN 'YTD' THEN year(ts) = year(last_ts)
    ELSE ts >= last_ts - to_days(days) END
