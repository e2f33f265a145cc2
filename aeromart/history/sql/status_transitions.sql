-- Changes of status between consecutive snapshots.
-- uses: snapshots
WITH steps AS (
    SELECT flight_key, lag(flight_status) OVER in_turn AS from_status, flight_status AS to_status,
        epoch_us(ingestion_timestamp) - epoch_us(lag(ingestion_timestamp) OVER in_turn) AS waited
    FROM snapshots WHERE flight_status IS NOT NULL
    WINDOW in_turn AS (PARTITION BY flight_key ORDER BY ingestion_timestamp, raw_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT flight_key) AS flights,
    avg(waited / 6e7) AS mean_minutes
FROM steps WHERE from_status <> to_status GROUP BY ALL
