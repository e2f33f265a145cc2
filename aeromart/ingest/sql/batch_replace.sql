-- The rows of each run in each batch after the load.
-- uses: reloaded_raw
SELECT source_name, batch_id, pipeline_run_id, count(*) AS row_count,
    max(ingestion_timestamp) AS last_loaded
FROM reloaded_raw
GROUP BY ALL
