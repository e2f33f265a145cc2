-- The preferred description of each airport.
-- uses: airport_candidates
SELECT DISTINCT ON (airport_iata) * EXCLUDE (clean_timezone, mentions)
FROM airport_candidates
ORDER BY airport_iata, airport_name, clean_timezone, airport_icao, timezone
