-- Every ordered pair of tickers with common recent dates; null where a side is constant on them.
SELECT a.ticker, b.ticker AS peer, count(*) AS shared_days,
    CASE WHEN min(a.return_pct) < max(a.return_pct) AND min(b.return_pct) < max(b.return_pct)
        THEN round(corr(a.return_pct, b.return_pct), 4) + 0 END AS correlation
FROM recent_returns AS a JOIN recent_returns AS b USING (date)
GROUP BY ALL
