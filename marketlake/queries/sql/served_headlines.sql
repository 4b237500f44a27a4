SELECT ticker,
    row_number() OVER (
        PARTITION BY ticker ORDER BY date DESC, headline, source, url NULLS FIRST)::INT AS recency,
    date, headline, url, source
FROM typed_records
WHERE kind = 'news' AND date IS NOT NULL AND ticker IS NOT NULL AND headline IS NOT NULL
QUALIFY recency <= 2000
