-- The fact of physical flights without its own key and its build time.
-- uses: physical_flights, operated_listings, operating_airline
SELECT date_key, md5(origin) AS departure_airport_key, md5(destination) AS arrival_airport_key,
    operating_airline_key, marketing_airline_key, md5(aircraft_icao24) AS aircraft_key,
    operating_carrier, operating_number, flight_status, is_shared, codeshare_count,
    departure_scheduled, departure_estimated, departure_actual, departure_delay_minutes,
    departure_terminal, departure_gate,
    arrival_scheduled, arrival_estimated, arrival_actual, arrival_delay_minutes,
    arrival_terminal, arrival_gate,
    raw_id, batch_id, ingestion_timestamp
FROM operated_listings
JOIN (SELECT raw_id, is_shared, codeshare_count FROM physical_flights) USING (raw_id)
JOIN (SELECT * EXCLUDE (operating_carrier) FROM operating_airline) USING (raw_id)
