-- The departure board at noon on 2026-12-18.
-- uses: snapshots
WITH known AS (
    SELECT DISTINCT ON (flight_key) * FROM snapshots
    WHERE ingestion_timestamp <= TIMESTAMPTZ '2026-12-18 12:00:00+00'
    ORDER BY ingestion_timestamp DESC, raw_id
)
SELECT flight_key, origin, destination, flight_identifier, flight_status, departure_scheduled,
    departure_estimated, departure_gate, ingestion_timestamp AS known_at
FROM known
WHERE departure_scheduled
    BETWEEN TIMESTAMPTZ '2026-12-17 12:00:00+00' AND TIMESTAMPTZ '2026-12-19 12:00:00+00'
