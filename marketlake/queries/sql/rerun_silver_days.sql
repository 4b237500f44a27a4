SELECT source_type, partition_date, count(*) AS records,
    count(DISTINCT external_id) AS distinct_ids,
    min(ingested_at) AS first_stamp, max(ingested_at) AS last_stamp, rewritten
FROM (
    SELECT *, true AS rewritten FROM build_silver
    UNION ALL BY NAME
    SELECT *, false AS rewritten
    FROM silver_records ANTI JOIN build_silver USING (source_type, partition_date))
GROUP BY ALL
