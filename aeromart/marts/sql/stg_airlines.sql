-- The preferred description of each airline code.
-- uses: airline_candidates
SELECT DISTINCT ON (coalesce(airline_iata, airline_icao))
    * EXCLUDE (marketing_mentions, operating_mentions)
FROM airline_candidates
ORDER BY airline_name, airline_iata, airline_icao
