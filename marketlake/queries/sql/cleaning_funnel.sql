SELECT ingest_date, sum(copies)::BIGINT AS records_in, sum(copies - 1)::BIGINT AS duplicates_exact,
    count(*) FILTER (reason = 'near_duplicate') AS duplicates_near,
    count(*) FILTER (reason <> 'near_duplicate') AS invalid,
    count(*) FILTER (reason IS NULL) AS records_out,
    count(DISTINCT external_id) FILTER (reason = 'near_duplicate') AS near_duplicate_ids
FROM screened_records
GROUP BY ALL
