-- The airline dimension without its build time.
-- uses: stg_airlines
SELECT md5(coalesce(airline_iata, airline_icao)) AS airline_key, * FROM stg_airlines
