SELECT date, ticker, (close - previous) / previous * 100 AS return_pct
FROM primary_series
WHERE previous <> 0
