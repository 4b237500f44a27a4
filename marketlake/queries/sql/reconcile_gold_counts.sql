SELECT table_name, row_count AS stored_rows, reported_rows, row_count - reported_rows AS drift
FROM build_gold LEFT JOIN (
    SELECT label_value AS table_name, last(reading ORDER BY pushed_at, reading) AS reported_rows
    FROM metric_samples
    WHERE job = 'gold' AND metric = 'gold_rows_loaded_total' AND label_name = 'table'
    GROUP BY ALL) USING (table_name)
