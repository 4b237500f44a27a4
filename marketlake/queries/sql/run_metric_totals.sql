SELECT day, sum(reading) FILTER (metric = 'bronze_records_total') AS bronze_records,
    sum(reading) FILTER (metric = 'silver_records_out_total') AS silver_records_out,
    sum(reading) FILTER (metric = 'silver_duplicates_exact_total')
        + sum(reading) FILTER (metric = 'silver_duplicates_approximate_total')
        AS duplicates_removed,
    sum(reading) FILTER (metric = 'silver_invalid_records_total') AS invalid_records,
    sum(reading) FILTER (metric = 'gold_rows_loaded_total') AS gold_rows,
    sum(reading) FILTER (metric = 'bronze_write_duration_seconds') AS bronze_seconds,
    sum(reading) FILTER (metric = 'silver_transform_duration_seconds') AS silver_seconds,
    sum(reading) FILTER (metric = 'gold_kpi_compute_duration_seconds') AS gold_seconds
FROM (
    SELECT timezone('UTC', pushed_at)::DATE AS day, job, metric, label_name, label_value,
        last(reading ORDER BY pushed_at, reading) AS reading
    FROM metric_samples GROUP BY ALL)
GROUP BY day
