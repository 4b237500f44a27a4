SELECT ticker, least(greatest((coalesce(mean_return, 0) + 5) / 10, 0), 1) AS return_score,
    least(coalesce(volatility, 0) / 5, 1) AS volatility_score,
    least(coalesce(news_rows, 0) / 100, 1) AS news_score,
    least(greatest(latest_close / 500, 0), 1) AS price_score
FROM price_metrics LEFT JOIN news_totals USING (ticker)
