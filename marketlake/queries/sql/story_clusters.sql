WITH RECURSIVE both_ways AS (
    SELECT ingest_date, id_a AS id, id_b AS other FROM near_duplicate_pairs
    UNION ALL
    SELECT ingest_date, id_b, id_a FROM near_duplicate_pairs),
survivors AS (SELECT ingest_date, id FROM both_ways GROUP BY ALL HAVING id < min(other)),
reach AS (
    SELECT ingest_date, id, id AS origin FROM survivors
    UNION
    SELECT ingest_date, other, origin FROM reach JOIN both_ways USING (ingest_date, id))
SELECT ingest_date, id AS external_id, min(origin) AS story_id,
    count(*) OVER (PARTITION BY ingest_date, min(origin)) AS story_size,
    bool_or(id = origin) AS survives
FROM reach
GROUP BY ingest_date, id
