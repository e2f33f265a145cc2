-- The full fact beside the one built from the loads before 2026-12-15.
-- uses: fact_listings, operated_listings
WITH early AS (
    SELECT DISTINCT ON (flight_date, flight_identifier, origin, destination) *
    FROM operated_listings
    WHERE ingestion_timestamp < TIMESTAMPTZ '2026-12-15 00:00:00+00'
    ORDER BY is_codeshare, airline_iata, ingestion_timestamp DESC, raw_id
)
SELECT fact.flight_date, fact.flight_identifier, fact.origin, fact.destination, fact.raw_id,
    fact.flight_status, fact.airline_key,
    CASE WHEN early.raw_id IS NULL THEN 'inserted' WHEN early.raw_id = fact.raw_id THEN 'unchanged'
        ELSE 'updated' END AS merge_action
FROM fact_listings AS fact LEFT JOIN early
    ON early.flight_date = fact.flight_date AND early.origin = fact.origin
    AND early.destination = fact.destination
    AND early.flight_identifier IS NOT DISTINCT FROM fact.flight_identifier
