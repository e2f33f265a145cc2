-- The fact over all listings.
-- uses: fact_listings
SELECT flight_date, flight_identifier, origin, destination, flight_key, raw_id, flight_status,
    departure_delay_minutes, arrival_delay_minutes, ingestion_timestamp
FROM fact_listings
