-- Known defects per load day.
-- uses: stg_flights
SELECT (listing.ingestion_timestamp AT TIME ZONE 'UTC')::DATE AS load_date, count(*) AS listings,
    count(*) FILTER (try(raw_payload ->> '$.airline.name') = 'empty') AS sentinel_airline_name,
    count(*) - count(flight_status) AS missing_status,
    count(*) FILTER (departure_timezone[1] IN ('+', '-') OR arrival_timezone[1] IN ('+', '-'))
        AS offset_timezone,
    count(coalesce(*COLUMNS('^codeshare_'))) AS codeshare_listings,
    count(*) FILTER (is_codeshare) - codeshare_listings AS hollow_codeshare_flag,
    count(*) FILTER (arrival_scheduled < departure_scheduled) AS arrival_before_departure,
    count(*) - count(aircraft_icao24) AS missing_aircraft
FROM stg_flights AS listing JOIN flights_raw USING (raw_id)
GROUP BY 1
