-- The raw rows of successful runs.
SELECT raw_id, pipeline_run_id, batch_id, execution_end AS committed_at,
    (epoch_us(execution_end) - epoch_us(ingestion_timestamp)) / 1e6 AS wait_seconds
FROM flights_raw JOIN run_ledger USING (pipeline_run_id)
WHERE execution_status = 'SUCCESS'
