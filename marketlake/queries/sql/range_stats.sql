WITH series AS (
    SELECT *, max(ts) OVER (PARTITION BY ticker, "interval") AS last_ts
    FROM (
        SELECT ticker, '1d' AS "interval", date::TIMESTAMP AS ts, source, high, low, close
        FROM daily_prices
        UNION ALL
        SELECT ticker, "interval", ts, '', high, low, close
        FROM intraday_prices WHERE "interval" <> '1d')),
ranges (range_name, days, sizes) AS (VALUES
    ('1D', 1, ['1m', '5m', '15m']), ('5D', 5, ['1m', '5m', '15m', '1h']),
    ('1M', 31, ['5m', '15m', '1h', '1d']), ('3M', 92, ['1h', '1d']), ('6M', 183, ['1h', '1d']),
    ('YTD', NULL, ['1h', '1d']), ('1Y', 365, ['1h', '1d']), ('5Y', 1826, ['1d']),
    ('ALL', NULL, ['1d']))
SELECT ticker, "interval", range_name, count(*) AS bars,
    (first(close ORDER BY ts DESC, source) - first(close ORDER BY ts, source))
        / nullif(first(close ORDER BY ts, source), 0) * 100 AS change_pct,
    max(high) AS high, min(low) AS low
FROM series JOIN (SELECT *, unnest(sizes) AS "interval" FROM ranges) USING ("interval")
WHERE CASE range_name WHEN 'ALL' THEN true WHEN 'YTD' THEN year(ts) = year(last_ts)
    ELSE ts >= last_ts - to_days(days) END
GROUP BY ALL
HAVING count(*) >= 2
