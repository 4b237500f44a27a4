SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer)::INT AS rank,
    peer, shared_days, correlation
FROM comparable_pairs
QUALIFY rank <= 5
