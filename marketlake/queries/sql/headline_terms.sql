SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank, count(*) AS occurrences
FROM headline_words
GROUP BY word
QUALIFY rank <= 60
