-- The aircraft dimension without its build time.
-- uses: stg_aircraft
SELECT md5(aircraft_icao24) AS aircraft_key, * FROM stg_aircraft
