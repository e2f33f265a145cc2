-- Each run's claimed and stored rows.
WITH held AS (SELECT pipeline_run_id, count(*) AS stored FROM flights_raw GROUP BY ALL)
SELECT pipeline_run_id, execution_status, rows_loaded, coalesce(stored, 0) AS raw_rows,
    CASE
        WHEN execution_status IS NULL THEN 'unaudited'
        WHEN rows_loaded = raw_rows THEN 'match'
        WHEN raw_rows = 0 AND EXISTS (
            SELECT 1 FROM flights_raw AS other
            WHERE other.source_name = run.source_name AND other.batch_id
                = strftime(run.execution_start AT TIME ZONE 'UTC', 'batch_%Y%m%d_%H')
        ) THEN 'replaced'
        ELSE 'mismatch'
    END AS verdict
FROM run_ledger AS run FULL JOIN held USING (pipeline_run_id)
