-- Outcomes, volumes and speed per day.
WITH timed AS (
    SELECT *, if(execution_status = 'SUCCESS' AND execution_end > execution_start,
        (epoch_us(execution_end) - epoch_us(execution_start)) / 1e6, NULL) AS duration
    FROM run_ledger
)
SELECT (execution_start AT TIME ZONE 'UTC')::DATE AS run_date, count(*) AS runs,
    count(DISTINCT source_name) AS sources,
    count(*) FILTER (execution_status = 'SUCCESS') AS succeeded,
    count(*) FILTER (execution_status = 'FAILED') AS failed,
    count(*) FILTER (execution_status = 'SKIPPED') AS skipped,
    sum(rows_loaded)::BIGINT AS rows_loaded, sum(rows_rejected)::BIGINT AS rows_rejected,
    avg(duration) AS mean_seconds,
    sum(rows_loaded) FILTER (duration IS NOT NULL) / sum(duration) AS rows_per_second
FROM timed
GROUP BY 1
