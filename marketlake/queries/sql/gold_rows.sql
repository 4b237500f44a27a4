-- Every row meant for Gold, and whether it has a value beyond its decimal type.
SELECT 'daily_prices' AS table_name, ticker, date, [date::TEXT, ticker, source] AS row_key,
    greatest(abs(open), abs(high), abs(low), abs(close)) >= 1e10 AS overflows
FROM daily_prices
UNION ALL
SELECT 'intraday_prices', ticker, date, [ticker, ts::TEXT, "interval"],
    greatest(abs(open), abs(high), abs(low), abs(close)) >= 1e10
FROM intraday_prices
UNION ALL
SELECT 'silver_sample', ticker, date, NULL,
    greatest(abs(open), abs(high), abs(low), abs(close), 0) >= 1e10
FROM silver_sample
UNION ALL
SELECT 'daily_returns', ticker, date, [date::TEXT, ticker], round(abs(return_pct), 6) >= 1e4
FROM daily_returns
UNION ALL
SELECT 'top_movers', ticker, date, [date::TEXT, direction, rank::TEXT],
    round(abs(return_pct), 6) >= 1e4
FROM top_movers
UNION ALL
SELECT 'rolling_volatility_7d', ticker, date, [date::TEXT, ticker], round(volatility, 8) >= 1e4
FROM rolling_volatility_7d
UNION ALL
SELECT 'news_volume_per_coin', ticker, date, [date::TEXT, ticker], false FROM news_volume_per_coin
UNION ALL
SELECT 'news_headlines', ticker, date, NULL, false FROM served_headlines
UNION ALL
SELECT 'news_sentiment_daily', ticker, date, [date::TEXT, ticker],
    round(abs(coalesce(return_pct, 0)), 6) >= 1e6
FROM news_sentiment_daily
