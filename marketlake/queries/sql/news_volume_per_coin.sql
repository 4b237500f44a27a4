SELECT date, ticker, count(*) AS headline_count
FROM typed_records
WHERE kind = 'news' AND date IS NOT NULL AND ticker IS NOT NULL
GROUP BY ALL
