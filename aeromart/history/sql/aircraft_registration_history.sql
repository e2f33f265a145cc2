-- One row per unbroken series of an airframe's listings with one registration.
-- uses: stg_flights
WITH islands AS (
    SELECT upper(aircraft_icao24) AS airframe, aircraft_registration, departure_scheduled,
        row_number() OVER (
            PARTITION BY airframe ORDER BY departure_scheduled, aircraft_registration, raw_id
        ) AS turn,
        turn - row_number() OVER (
            PARTITION BY airframe, aircraft_registration ORDER BY departure_scheduled, raw_id
        ) AS island
    FROM stg_flights
    WHERE airframe IS NOT NULL AND aircraft_registration IS NOT NULL
        AND departure_scheduled IS NOT NULL
)
SELECT airframe AS aircraft_icao24, row_number() OVER in_turn AS version_number,
    aircraft_registration, min(departure_scheduled) AS valid_from,
    lead(min(departure_scheduled)) OVER in_turn AS valid_to, count(*) AS listings
FROM islands
GROUP BY airframe, aircraft_registration, island
WINDOW in_turn AS (PARTITION BY airframe ORDER BY min(turn))
