SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY place)::INT AS position,
    ticker
FROM typed_tickers
QUALIFY count(*) OVER (PARTITION BY request_id) BETWEEN 2 AND 6
