SELECT row_number() OVER (ORDER BY date DESC, ticker, source) AS position, *,
    count(*) OVER () AS total
FROM daily_prices
WHERE source ILIKE '%VAULT_s%' AND date BETWEEN '2025-01-01' AND '2025-06-15'
QUALIFY position BETWEEN 101 AND 150
