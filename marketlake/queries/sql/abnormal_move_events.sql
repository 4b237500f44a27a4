WITH moves AS (
    SELECT date, ticker, return_pct,
        lag(volatility) OVER (PARTITION BY ticker ORDER BY date) AS prior_volatility
    FROM daily_returns LEFT JOIN rolling_volatility_7d USING (date, ticker)),
counted AS (
    SELECT moves.*, return_pct / prior_volatility AS z_score,
        coalesce(sum(headline_count) FILTER (news.date = moves.date), 0)::BIGINT AS headline_count,
        coalesce(sum(headline_count) FILTER (news.date < moves.date), 0)::BIGINT AS prior_headlines
    FROM moves LEFT JOIN news_volume_per_coin AS news
        ON news.ticker = moves.ticker AND news.date BETWEEN moves.date - 30 AND moves.date
    WHERE prior_volatility > 0.000001 AND abs(return_pct / prior_volatility) > 3
    GROUP BY ALL)
SELECT *, 10 * headline_count > prior_headlines AS news_spike FROM counted
