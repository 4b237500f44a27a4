SELECT *, dense_rank() OVER (ORDER BY feed_bytes DESC, feed)::INT AS feed_rank
FROM (
    SELECT feed, ingest_date, count(DISTINCT file_name) AS files, count(*) AS lines,
        sum(strlen(line) + 1)::BIGINT AS bytes,
        sum(bytes) OVER (PARTITION BY feed)::BIGINT AS feed_bytes,
        sum(bytes) OVER ()::BIGINT AS layer_bytes
    FROM bronze_lines GROUP BY feed, ingest_date)
