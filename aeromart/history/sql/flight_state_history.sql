-- One row per unbroken series of a flight's snapshots with equal status and delays.
-- uses: snapshots
WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY flight_key ORDER BY ingestion_timestamp, raw_id) AS turn,
        turn - row_number() OVER (
            PARTITION BY flight_key, flight_status, departure_delay_minutes, arrival_delay_minutes
            ORDER BY ingestion_timestamp, raw_id) AS island
    FROM snapshots
)
SELECT flight_key, row_number() OVER in_turn AS version_number,
    flight_status, departure_delay_minutes, arrival_delay_minutes,
    min(ingestion_timestamp) AS valid_from, lead(min(ingestion_timestamp)) OVER in_turn AS valid_to,
    count(*) AS snapshots
FROM islands
GROUP BY flight_key, flight_status, departure_delay_minutes, arrival_delay_minutes, island
WINDOW in_turn AS (PARTITION BY flight_key ORDER BY min(turn))
