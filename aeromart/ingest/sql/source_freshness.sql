-- The age of each source's newest row on 2026-12-30.
SELECT source_name, source_endpoint, max(ingestion_timestamp) AS last_loaded,
    (epoch_us(TIMESTAMP '2026-12-30') - epoch_us(last_loaded)) / 1e6 AS age_seconds,
    count(DISTINCT batch_id) AS batches, count(*) AS row_count
FROM flights_raw
GROUP BY 1, 2
