-- The rejected listings after mending, with the rules that they still break.
-- uses: stg_flights, quarantine_listings, airport_candidates, airport_timezone_repair
WITH codes AS (
    SELECT DISTINCT ON (icao) airport_icao AS icao, airport_iata AS iata
    FROM airport_candidates GROUP BY icao, iata ORDER BY sum(mentions) DESC, iata
),
placed AS (
    SELECT stg_flights.*, coalesce(departure_airport_iata, leaving.iata) AS origin,
        coalesce(arrival_airport_iata, reaching.iata) AS destination,
        lower(trim(flight_status, ' ')) AS tidy_status,
        tidy_status IN ('scheduled', 'active', 'landed', 'cancelled', 'incident', 'diverted')
            AS is_accepted,
        arrival_scheduled + INTERVAL 24 HOUR AS next_day
    FROM stg_flights SEMI JOIN quarantine_listings USING (raw_id)
    LEFT JOIN codes AS leaving ON leaving.icao = departure_airport_icao
    LEFT JOIN codes AS reaching ON reaching.icao = arrival_airport_icao
),
mended AS (
    SELECT raw_id, departure_scheduled, is_accepted,
        coalesce(flight_date, timezone(timezone, departure_scheduled)::DATE) AS flight_date,
        origin, destination, if(is_accepted, tidy_status, flight_status) AS flight_status,
        if(arrival_scheduled < departure_scheduled AND next_day >= departure_scheduled,
            next_day, arrival_scheduled) AS arrival_scheduled
    FROM placed LEFT JOIN airport_timezone_repair ON airport_iata = origin
)
SELECT * EXCLUDE (departure_scheduled, is_accepted),
    nullif(concat_ws(',',
        if(flight_date IS NULL, 'missing_date', NULL),
        if(origin IS NULL, 'missing_origin', NULL),
        if(destination IS NULL, 'missing_destination', NULL),
        if(NOT is_accepted, 'bad_status', NULL),
        if(arrival_scheduled < departure_scheduled, 'arrival_before_departure', NULL)
    ), '') AS remaining_reasons,
    remaining_reasons IS NULL AS released
FROM mended
