WITH spans AS (
    SELECT ticker, min(date) AS first_news, max(date) AS last_news
    FROM news_volume_per_coin GROUP BY ALL),
observed AS (
    SELECT ticker, coalesce(headline_count, 0) AS n, return_pct AS r
    FROM daily_returns JOIN spans USING (ticker) LEFT JOIN news_volume_per_coin USING (ticker, date)
    WHERE date BETWEEN first_news AND last_news)
SELECT ticker, count(*) AS days, count(*) FILTER (n > 0) AS news_days,
    IF(min(n) < max(n) AND min(r) < max(r), round(corr(n, r), 4), 0) AS return_correlation,
    IF(min(n) < max(n) AND min(abs(r)) < max(abs(r)), round(corr(n, abs(r)), 4), 0)
        AS size_correlation
FROM observed
GROUP BY ticker
HAVING count(*) >= 3
