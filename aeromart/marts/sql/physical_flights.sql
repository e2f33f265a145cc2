-- One row per flight that was operated, with its number of codeshares.
-- uses: operated_listings
SELECT raw_id, flight_date, operating_carrier, operating_number, origin, destination, flight_status,
    departure_scheduled, departure_actual, departure_delay_minutes,
    arrival_scheduled, arrival_actual, arrival_delay_minutes, aircraft_icao24,
    count(DISTINCT [marketing_carrier, flight_number]) FILTER (has_codeshare)
        OVER (PARTITION BY flight) AS codeshare_count,
    codeshare_count > 0 AS is_shared
FROM operated_listings
QUALIFY row_number() OVER (
    PARTITION BY flight ORDER BY has_codeshare, ingestion_timestamp DESC, raw_id) = 1
