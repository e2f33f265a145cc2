-- Every distinct description of an airline.
-- uses: stg_flights
WITH roles AS (
    SELECT airline_iata, airline_icao, airline_name, true AS sells
    FROM stg_flights WHERE coalesce(airline_iata, airline_icao) IS NOT NULL
    UNION ALL
    SELECT codeshare_airline_iata, codeshare_airline_icao, codeshare_airline_name, false
    FROM stg_flights WHERE codeshare_airline_iata IS NOT NULL
)
SELECT airline_iata, airline_icao, airline_name,
    count(*) FILTER (sells) AS marketing_mentions, count(*) FILTER (NOT sells) AS operating_mentions
FROM roles GROUP BY ALL
