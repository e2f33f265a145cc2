-- The primary key of every row of the five marts.
-- uses: fact_listings, calendar_days, airport_dimension_rows, airline_dimension_rows, aircraft_dimension_rows
SELECT 'fact_flight' AS table_name, 'flight_key' AS column_name, flight_key AS key_value
FROM fact_listings
UNION ALL SELECT 'dim_date', 'date_key', date_key::VARCHAR FROM calendar_days
UNION ALL SELECT 'dim_airport', 'airport_key', airport_key FROM airport_dimension_rows
UNION ALL SELECT 'dim_airline', 'airline_key', airline_key FROM airline_dimension_rows
UNION ALL SELECT 'dim_aircraft', 'aircraft_key', aircraft_key FROM aircraft_dimension_rows
