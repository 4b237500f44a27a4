WITH RECURSIVE strong AS (SELECT ticker, peer FROM comparable_pairs WHERE correlation >= 0.8),
reach AS (
    SELECT DISTINCT ticker, ticker AS reached FROM recent_returns
    UNION
    SELECT reach.ticker, strong.peer FROM reach JOIN strong ON strong.ticker = reach.reached)
SELECT ticker, min(reached) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) FROM strong WHERE strong.ticker = reach.ticker) AS links
FROM reach
GROUP BY ticker
