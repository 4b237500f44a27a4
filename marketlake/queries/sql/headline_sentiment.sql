WITH texts AS (
    SELECT DISTINCT headline, regexp_extract_all(headline, '[\p{L}\p{N}'']+') AS tokens
    FROM typed_records WHERE kind = 'news' AND headline IS NOT NULL),
looked_up AS (
    SELECT headline, place, token, kind, weight,
        IF(kind = 'booster', weight, 0) AS boost, IF(kind = 'negator', weight, 1) AS factor,
        min(place) FILTER (lower(token) = 'but') OVER (PARTITION BY headline) AS turn
    FROM (SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM texts)
    LEFT JOIN sentiment_lexicon ON term = lower(token)),
strengths AS (
    SELECT headline, kind,
        (weight + sign(weight) * (
            IF(NOT regexp_matches(token, '\p{Ll}') AND regexp_matches(headline, '\p{Ll}'), 0.733, 0)
            + lag(boost, 1, 0) OVER text + 0.95 * lag(boost, 2, 0) OVER text
            + 0.9 * lag(boost, 3, 0) OVER text))
        * lag(factor, 1, 1) OVER text * lag(factor, 2, 1) OVER text * lag(factor, 3, 1) OVER text
        * CASE WHEN place < turn THEN 0.5 WHEN place > turn THEN 1.5 ELSE 1 END AS strength
    FROM looked_up
    WINDOW text AS (PARTITION BY headline ORDER BY place)),
sums AS (
    SELECT headline, round(coalesce(sum(strength) FILTER (kind = 'valence'), 0), 9) AS plain,
        plain + sign(plain) * 0.292 * least(len(regexp_extract_all(headline, '!')), 4) AS x
    FROM texts LEFT JOIN strengths USING (headline)
    GROUP BY headline)
SELECT headline,
    IF(headline = '', NULL, round(x / sqrt(x * x + 15), 4))::DECIMAL(6, 4) AS sentiment,
    CASE WHEN sentiment > 0.15 THEN 'positive' WHEN sentiment < -0.15 THEN 'negative'
        ELSE 'neutral' END AS sentiment_label
FROM sums
