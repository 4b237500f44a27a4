SELECT request_id, word,
    row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, word)::INT AS rank,
    count(*) AS occurrences
FROM requested_tickers JOIN headline_words USING (ticker)
GROUP BY request_id, word
QUALIFY rank <= 60
