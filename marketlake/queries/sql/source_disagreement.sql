SELECT ticker, source, primary_source, count(gap) AS shared_days,
    count(*) FILTER (is_extra) AS extra_days, avg(gap) AS mean_gap_pct, max(gap) AS max_gap_pct
FROM (
    SELECT other.ticker, other.source, chosen.source AS primary_source,
        main.close IS NULL AS is_extra,
        abs(other.close - main.close) / abs(nullif(main.close, 0)) * 100 AS gap
    FROM daily_prices AS other
    JOIN primary_source AS chosen ON chosen.ticker = other.ticker AND chosen.source <> other.source
    LEFT JOIN daily_prices AS main
        ON main.ticker = other.ticker AND main.source = chosen.source AND main.date = other.date)
GROUP BY ALL
