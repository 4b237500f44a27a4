SELECT exact_dedup.*, duplicate_of,
    CASE WHEN duplicate_of IS NOT NULL THEN 'near_duplicate'
        WHEN source IS NULL THEN 'null_source' WHEN source_type IS NULL THEN 'null_source_type'
        WHEN external_id IS NULL THEN 'null_external_id' WHEN date IS NULL THEN 'null_date'
    END AS reason
FROM exact_dedup LEFT JOIN (
    SELECT ingest_date, id_b AS external_id, min(id_a) AS duplicate_of
    FROM near_duplicate_pairs GROUP BY ALL) USING (ingest_date, external_id)
