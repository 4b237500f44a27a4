SELECT ticker, mean_return, volatility, latest_close
FROM (SELECT ticker, close AS latest_close FROM ranked_prices WHERE place = 1)
LEFT JOIN (
    SELECT ticker, avg(return_pct) AS mean_return, stddev_samp(return_pct) AS volatility
    FROM daily_returns GROUP BY ALL) USING (ticker)
