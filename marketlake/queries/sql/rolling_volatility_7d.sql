SELECT date, ticker, stddev_samp(return_pct) OVER week AS volatility,
    (count(*) OVER week)::INT AS sample_size
FROM daily_returns
WINDOW week AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING)
QUALIFY sample_size >= 3
