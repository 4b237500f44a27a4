SELECT request_id, tickers, count(ticker)::INT AS ticker_count,
    IF(count(ticker) < 2, 'too_few', 'too_many') AS reason
FROM compare_requests LEFT JOIN typed_tickers USING (request_id)
GROUP BY ALL
HAVING count(ticker) NOT BETWEEN 2 AND 6
