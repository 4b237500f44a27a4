SELECT ticker, count(*) AS pairs,
    IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), 0) AS correlation,
    IF(min(x) < max(x) AND min(y) < max(y), regr_slope(y, x), 0) AS slope,
    avg(y) - slope * avg(x) AS intercept,
    CASE WHEN abs(correlation) < 0.1 THEN 'none' WHEN abs(correlation) < 0.3 THEN 'weak'
        ELSE 'moderate' END AS strength
FROM (SELECT ticker, avg_sentiment::DOUBLE AS x, next_return_pct AS y FROM sentiment_lead_pairs)
GROUP BY ticker
HAVING count(*) >= 3
