-- The unsuccessful runs between one success of a source and the next.
WITH numbered AS (
    SELECT *, count(*) FILTER (execution_status = 'SUCCESS') OVER (
        PARTITION BY source_name ORDER BY execution_start, pipeline_run_id) AS successes
    FROM run_ledger
),
outages AS (
    SELECT source_name, successes,
        first(pipeline_run_id ORDER BY execution_start, pipeline_run_id) AS first_run_id,
        first(failure_reason ORDER BY execution_start, pipeline_run_id) AS first_reason,
        min(execution_start) AS started_at, count(*) AS runs,
        count(*) FILTER (execution_status = 'SKIPPED') AS skipped_runs
    FROM numbered WHERE execution_status <> 'SUCCESS' GROUP BY ALL
)
SELECT first_run_id, outages.source_name, started_at, first_reason, runs, skipped_runs,
    recovery.execution_start AS recovered_at
FROM outages LEFT JOIN numbered AS recovery
    ON recovery.source_name = outages.source_name AND recovery.execution_status = 'SUCCESS'
    AND recovery.successes = outages.successes + 1
