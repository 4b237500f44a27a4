-- Going through text rounds a price's shortest decimal form, not its binary value.
SELECT date, ticker, source, open::TEXT::DECIMAL(18, 8) AS open, high::TEXT::DECIMAL(18, 8) AS high,
    low::TEXT::DECIMAL(18, 8) AS low, close::TEXT::DECIMAL(18, 8) AS close, volume
FROM daily_prices
WHERE greatest(abs(open), abs(high), abs(low), abs(close)) < 1e10
