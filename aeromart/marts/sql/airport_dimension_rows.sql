-- The airport dimension without its build time.
-- uses: stg_airports
SELECT md5(airport_iata) AS airport_key,
    * REPLACE (if(timezone[1] IN ('+', '-'), NULL, timezone) AS timezone)
FROM stg_airports
