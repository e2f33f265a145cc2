-- Combinations of date, flight code and route with several fact rows.
-- uses: fact_listings
SELECT date_key, flight_identifier, COLUMNS('_airport_key$'), count(*) AS duplicate_count
FROM fact_listings GROUP BY ALL HAVING duplicate_count > 1
