WITH drops (table_name, forbidden_nulls) AS (VALUES
    ('daily_prices', (
        SELECT count(*) FROM typed_records
        WHERE kind = 'daily' AND close IS NOT NULL AND (ticker IS NULL OR date IS NULL))),
    ('intraday_prices', (
        SELECT count(*) FROM typed_records
        WHERE kind = 'intraday' AND close IS NOT NULL AND ts IS NOT NULL
            AND (ticker IS NULL OR "interval" IS NULL OR instant IS NULL))),
    ('news_volume_per_coin', (
        SELECT count(*) FROM typed_records
        WHERE kind = 'news' AND ticker IS NOT NULL AND date IS NULL)),
    ('daily_returns', (SELECT count(*) FROM primary_series WHERE previous = 0)),
    ('top_movers', 0), ('rolling_volatility_7d', 0)),
keyed AS (SELECT *, count(*) OVER (PARTITION BY table_name, row_key) AS uses FROM gold_rows)
SELECT table_name, count(uses) AS row_count,
    count(DISTINCT row_key) FILTER (uses > 1) AS duplicate_keys, forbidden_nulls,
    count(*) FILTER (overflows) AS overflows
FROM drops LEFT JOIN keyed USING (table_name)
GROUP BY table_name, forbidden_nulls
