-- Fact rows and their mean departure delay per origin.
-- uses: fact_listings, airport_dimension_rows
SELECT airport_key, airport_iata, airport_name, count(*) AS flights,
    count(departure_delay_minutes) AS known_delays,
    avg(departure_delay_minutes) AS mean_departure_delay
FROM fact_listings JOIN airport_dimension_rows ON airport_key = departure_airport_key
GROUP BY ALL
