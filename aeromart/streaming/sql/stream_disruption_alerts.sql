-- The first snapshot of each flight that shows each kind of disruption.
-- uses: snapshots
WITH shown AS (
    SELECT *, flight_status AS alert_kind FROM snapshots
    WHERE flight_status IN ('cancelled', 'diverted', 'incident')
    UNION ALL
    SELECT *, 'long_delay' FROM snapshots WHERE departure_delay_minutes >= 120
)
SELECT DISTINCT ON (flight_key, alert_kind)
    flight_key, alert_kind, origin, ingestion_timestamp AS raised_at, raw_id
FROM shown ORDER BY ingestion_timestamp, raw_id
