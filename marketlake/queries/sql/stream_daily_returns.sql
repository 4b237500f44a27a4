SELECT * FROM daily_returns LEFT JOIN rolling_volatility_7d USING (date, ticker)
