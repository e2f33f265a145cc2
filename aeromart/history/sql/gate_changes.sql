-- Changes of gate between consecutive snapshots, per origin.
-- uses: snapshots
WITH steps AS (
    SELECT origin, flight_key, departure_gate <> lag(departure_gate) OVER (
        PARTITION BY flight_key ORDER BY ingestion_timestamp, raw_id) AS moved
    FROM snapshots WHERE departure_gate IS NOT NULL
)
SELECT origin, count(DISTINCT flight_key) AS flights,
    count(DISTINCT flight_key) FILTER (moved) AS changed_flights,
    count(*) FILTER (moved) AS changes,
    changed_flights / flights AS changed_share
FROM steps GROUP BY 1
