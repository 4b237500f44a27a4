SELECT * EXCLUDE (ingest_date, dedup_hash, copies, duplicate_of, reason), dedup_hash,
    ingest_date AS partition_date
FROM screened_records
WHERE reason IS NULL
