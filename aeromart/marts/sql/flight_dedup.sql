-- The listing that stands for each date, flight code and route.
-- uses: fact_listings
SELECT flight_date, flight_identifier, origin, destination, raw_id, is_codeshare, airline_iata,
    ingestion_timestamp
FROM fact_listings
