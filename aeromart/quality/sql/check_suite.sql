-- The number of violations of each declared check.
-- uses: primary_keys, check_unique, check_not_null, check_relationships, check_accepted_values, check_duplicate_grain, airport_dimension_rows
WITH marts (mart, key) AS (
    VALUES ('fact_flight', 'flight_key'), ('dim_date', 'date_key'), ('dim_airport', 'airport_key'),
        ('dim_airline', 'airline_key'), ('dim_aircraft', 'aircraft_key')
),
counts (table_name, column_name, check_name, failures) AS (
    SELECT *, 'unique', (SELECT count(*) FROM check_unique WHERE table_name = mart) FROM marts
    UNION ALL
    SELECT *, 'not_null',
        (SELECT count(*) FROM primary_keys WHERE table_name = mart AND key_value IS NULL)
    FROM marts
    UNION ALL
    SELECT 'fact_flight', key, 'not_null',
        (SELECT count(*) FROM check_not_null WHERE column_name = key)
    FROM unnest(['date_key', 'departure_airport_key', 'arrival_airport_key']) AS required (key)
    UNION ALL
    SELECT 'dim_airport', 'airport_iata', 'not_null', count(*) - count(airport_iata)
    FROM airport_dimension_rows
    UNION ALL
    SELECT 'fact_flight', 'date_key', 'relationships', count(*) FROM check_relationships
    UNION ALL
    SELECT 'fact_flight', 'flight_status', 'accepted_values', count(*) FROM check_accepted_values
    UNION ALL
    SELECT 'fact_flight', '*', 'duplicate_grain', count(*) FROM check_duplicate_grain
)
SELECT *, failures = 0 AS passed FROM counts
