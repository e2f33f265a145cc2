-- The flight fact without its build time.
-- uses: fact_listings
SELECT flight_key, date_key, departure_airport_key, arrival_airport_key, airline_key, aircraft_key,
    flight_number, flight_iata, flight_icao, flight_status,
    is_codeshare, codeshare_airline_name, codeshare_flight_number,
    departure_scheduled, departure_estimated, departure_actual, departure_delay_minutes,
    departure_terminal, departure_gate,
    arrival_scheduled, arrival_estimated, arrival_actual, arrival_delay_minutes,
    arrival_terminal, arrival_gate,
    raw_id, batch_id, ingestion_timestamp
FROM fact_listings
