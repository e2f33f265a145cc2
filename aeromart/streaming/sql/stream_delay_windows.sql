-- Listings and flights per origin in three-hour windows that start every hour.
-- uses: operated_listings
SELECT (date_trunc('hour', ingestion_timestamp AT TIME ZONE 'UTC') - to_hours(back))
        AT TIME ZONE 'UTC' AS window_start,
    origin, count(*) AS listings, count(DISTINCT flight_key) AS flights,
    count(DISTINCT flight_key) FILTER (departure_delay_minutes >= 15) AS late_flights,
    max(departure_delay_minutes) AS max_departure_delay
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM operated_listings)
GROUP BY 1, 2
