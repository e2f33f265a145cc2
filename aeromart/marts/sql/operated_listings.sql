-- Listings with a date and both airports, with their fact key and the flight that operates them.
-- uses: stg_flights
SELECT *,
    departure_airport_iata AS origin,
    arrival_airport_iata AS destination,
    coalesce(flight_icao, flight_iata) AS flight_identifier,
    md5(concat(flight_date, '|', flight_identifier, '|', origin, '|', destination)) AS flight_key,
    strftime(flight_date, '%Y%m%d')::BIGINT AS date_key,
    coalesce(codeshare_airline_name, codeshare_airline_iata, codeshare_airline_icao,
        codeshare_flight_number) IS NOT NULL AS has_codeshare,
    upper(coalesce(airline_iata, airline_icao)) AS marketing_carrier,
    if(has_codeshare, upper(coalesce(codeshare_airline_iata, codeshare_airline_icao)),
        marketing_carrier) AS operating_carrier,
    if(has_codeshare, codeshare_flight_number, flight_number) AS operating_number,
    [flight_date::VARCHAR, operating_carrier, operating_number, origin, destination,
        if(operating_carrier IS NULL OR operating_number IS NULL, raw_id, NULL)] AS flight
FROM stg_flights
WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
