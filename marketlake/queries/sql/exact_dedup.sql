SELECT ingest_date, sha256(concat(source, '|', external_id, '|', ingested_at)) AS dedup_hash,
    count(*) OVER (PARTITION BY ingest_date, dedup_hash) AS copies,
    * EXCLUDE (feed, ingest_date, corrupt)
FROM bronze_scan
QUALIFY row_number() OVER (
    PARTITION BY ingest_date, dedup_hash
    ORDER BY source NULLS FIRST, source_type NULLS FIRST, external_id NULLS FIRST,
        ticker NULLS FIRST, date NULLS FIRST, ts NULLS FIRST, "interval" NULLS FIRST,
        open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST,
        headline NULLS FIRST, url NULLS FIRST, publisher NULLS FIRST, ingested_at NULLS FIRST) = 1
