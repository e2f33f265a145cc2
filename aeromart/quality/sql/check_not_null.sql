-- The null values in the fact's required columns.
-- uses: fact_listings
SELECT raw_id, column_name, flight_key, batch_id
FROM (
    SELECT *,
        unnest(['flight_key', 'date_key', 'departure_airport_key', 'arrival_airport_key',
            'airline_key', 'flight_status']) AS column_name,
        unnest([flight_key, date_key::VARCHAR, departure_airport_key, arrival_airport_key,
            airline_key, flight_status]) AS content
    FROM fact_listings
)
WHERE content IS NULL
