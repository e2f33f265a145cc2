-- Each airline code with all the codes that it can reach.
-- uses: stg_flights
WITH RECURSIVE pairs AS (
    SELECT 'IATA:' || upper(nullif(iata, '')) AS iata, 'ICAO:' || upper(nullif(icao, '')) AS icao
    FROM (
        SELECT airline_iata AS iata, airline_icao AS icao FROM stg_flights
        UNION SELECT codeshare_airline_iata, codeshare_airline_icao FROM stg_flights
    )
),
links (here, there) AS (SELECT iata, icao FROM pairs UNION SELECT icao, iata FROM pairs),
reach (airline_code, relative) AS (
    SELECT here, here FROM links WHERE here IS NOT NULL
    UNION
    SELECT airline_code, there FROM reach JOIN links ON here = relative WHERE there IS NOT NULL
)
SELECT airline_code, min(relative) AS family_code, count(*) AS family_size FROM reach GROUP BY 1
