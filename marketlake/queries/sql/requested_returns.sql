SELECT request_id, ticker, return_pct, min(return_pct) OVER request AS lo,
    max(return_pct) OVER request AS hi
FROM requested_tickers JOIN recent_returns USING (ticker)
WINDOW request AS (PARTITION BY request_id)
