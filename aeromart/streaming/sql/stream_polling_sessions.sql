-- Each source's rows, cut wherever more than six hours pass.
WITH gaps AS (
    SELECT *, epoch_us(ingestion_timestamp) - lag(epoch_us(ingestion_timestamp)) OVER (
        PARTITION BY source_name ORDER BY ingestion_timestamp) AS gap
    FROM flights_raw
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 6 * 3600000000) OVER (
        PARTITION BY source_name ORDER BY ingestion_timestamp) AS breaks
    FROM gaps
)
SELECT source_name, min(ingestion_timestamp) AS session_start,
    max(ingestion_timestamp) AS session_end, count(*) AS listings,
    count(DISTINCT pipeline_run_id) AS runs
FROM numbered GROUP BY source_name, breaks
