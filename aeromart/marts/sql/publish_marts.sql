-- The rows and keys of the nine models.
-- uses: primary_keys, stg_flights, stg_airports, stg_airlines, stg_aircraft
SELECT table_name AS model_name, 'table' AS materialization, count(column_name) AS row_count,
    count(DISTINCT key_value) AS distinct_keys
FROM unnest(['fact_flight', 'dim_date', 'dim_airport', 'dim_airline', 'dim_aircraft'])
    AS marts (table_name)
LEFT JOIN primary_keys USING (table_name)
GROUP BY 1
UNION ALL SELECT 'stg_flights', 'view', count(*), NULL FROM stg_flights
UNION ALL SELECT 'stg_airports', 'view', count(*), NULL FROM stg_airports
UNION ALL SELECT 'stg_airlines', 'view', count(*), NULL FROM stg_airlines
UNION ALL SELECT 'stg_aircraft', 'view', count(*), NULL FROM stg_aircraft
