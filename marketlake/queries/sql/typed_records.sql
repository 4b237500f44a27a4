-- Silver with its dates, times and prices checked; whatever is malformed becomes null.
SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
            THEN try_cast(date AS DATE) END AS date,
        CASE WHEN isfinite(open) THEN open END AS open,
        CASE WHEN isfinite(high) THEN high END AS high,
        CASE WHEN isfinite(low) THEN low END AS low,
        CASE WHEN isfinite(close) THEN close END AS close),
    CASE WHEN ts >= '0001' AND regexp_full_match(
            ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
        THEN timezone('UTC', try_cast(ts AS TIMESTAMPTZ)) END AS instant,
    CASE WHEN source_type IN ('crypto_news', 'news') THEN 'news'
        WHEN source_type = 'intraday' THEN 'intraday' ELSE 'daily' END AS kind
FROM silver_records
