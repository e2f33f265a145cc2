-- Whether each listing has a codeshare key, and whether that names an operator.
-- uses: stg_flights
SELECT raw_id, is_codeshare,
    coalesce(codeshare_airline_name, codeshare_airline_iata, codeshare_airline_icao,
        codeshare_flight_number) IS NOT NULL AS has_codeshare
FROM stg_flights
