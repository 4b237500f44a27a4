SELECT ticker,
    coalesce(list("interval" ORDER BY place) FILTER (bars > 1 AND place > 0), []) AS intervals
FROM (
    SELECT ticker, "interval", list_position(['1m', '5m', '15m', '1h'], "interval") AS place,
        count(*) AS bars
    FROM intraday_prices GROUP BY ALL)
GROUP BY ticker
