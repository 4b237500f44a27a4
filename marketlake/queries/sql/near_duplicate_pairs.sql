WITH texts AS (
    SELECT ingest_date, external_id AS id, regexp_extract_all(
        lower(max(coalesce(nullif(headline, ''), url, ''))), '[\p{L}\p{N}_]+') AS tokens
    FROM exact_dedup WHERE source_type = 'crypto_news' AND external_id <> '' GROUP BY ALL),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY ingest_date, id) AS size
    FROM (
        SELECT DISTINCT ingest_date, id,
            array_to_string(tokens[place:place + width - 1], ' ') AS shingle
        FROM (
            SELECT *, IF(len(tokens) < 5, 1, 5) AS width, generate_subscripts(tokens, 1) AS place
            FROM texts)
        WHERE place + width - 1 <= len(tokens)))
SELECT ingest_date, a.id AS id_a, b.id AS id_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM shingles AS a JOIN shingles AS b USING (ingest_date, shingle)
WHERE a.id < b.id
GROUP BY ingest_date, a.id, b.id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
