SELECT date, 'gain' AS direction,
    row_number() OVER (PARTITION BY date ORDER BY return_pct DESC, ticker)::INT AS rank,
    ticker, return_pct
FROM daily_returns QUALIFY rank <= 10
UNION ALL
SELECT date, 'loss', row_number() OVER (PARTITION BY date ORDER BY return_pct, ticker)::INT AS rank,
    ticker, return_pct
FROM daily_returns QUALIFY rank <= 10
