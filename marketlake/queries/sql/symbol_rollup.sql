SELECT ticker, min(source) AS source,
    CASE WHEN ends_with(min(source), '_etf') THEN 'ETF'
        WHEN ends_with(min(source), '_stock') THEN 'Stock' ELSE 'Crypto' END AS asset_kind,
    sum(ohlcv_rows)::BIGINT AS ohlcv_rows, max(news_rows) AS news_rows,
    min(first_date) AS first_date, max(last_date) AS last_date,
    first(latest_close ORDER BY source) AS latest_close
FROM symbol_catalog
GROUP BY ticker
