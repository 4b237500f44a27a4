SELECT *
FROM (
    SELECT * FROM silver_records
    UNION ALL
    SELECT * EXCLUDE (feed, ingest_date, corrupt), ingest_date
    FROM bronze_scan
    WHERE source IS NOT NULL AND source_type IS NOT NULL AND external_id IS NOT NULL
        AND date IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY source, external_id
    ORDER BY ingested_at DESC NULLS LAST, partition_date DESC, source_type DESC,
        ticker DESC NULLS LAST, date DESC, ts DESC NULLS LAST, "interval" DESC NULLS LAST,
        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
        volume DESC NULLS LAST, headline DESC NULLS LAST, url DESC NULLS LAST,
        publisher DESC NULLS LAST) = 1
