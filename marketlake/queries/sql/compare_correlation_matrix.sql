WITH lineup AS (SELECT DISTINCT request_id, ticker FROM requested_returns)
SELECT request_id, a.ticker AS ticker_a, b.ticker AS ticker_b,
    coalesce(shared_days, 0) AS shared_days, coalesce(correlation, 0) AS correlation
FROM lineup AS a JOIN lineup AS b USING (request_id)
LEFT JOIN shared_returns AS pair ON pair.ticker = a.ticker AND pair.peer = b.ticker
