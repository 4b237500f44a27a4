SELECT ingest_date, dedup_hash, source, source_type, external_id, date, reason, duplicate_of
FROM screened_records
WHERE reason IS NOT NULL
