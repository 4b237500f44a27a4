WITH quotes AS (
    SELECT * FROM ranked_prices WHERE place <= 90
    QUALIFY source = min(source) OVER (PARTITION BY ticker, date))
SELECT request_id, ticker, date, return_pct, close, coalesce(volume, 0) AS volume,
    IF(return_pct >= 0, 'gain', 'loss') AS direction
FROM requested_tickers JOIN recent_returns USING (ticker) JOIN quotes USING (ticker, date)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY date, ticker) <= 200
