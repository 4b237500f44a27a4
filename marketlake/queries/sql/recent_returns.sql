SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date DESC)::INT AS recency,
    return_pct
FROM daily_returns
QUALIFY recency <= 90
