-- Physical flights with several fact rows.
-- uses: fact_listings
SELECT date_key, operating_carrier, operating_number, departure_airport_key, arrival_airport_key,
    count(*) AS duplicate_count
FROM fact_listings
WHERE operating_carrier IS NOT NULL AND operating_number IS NOT NULL
GROUP BY ALL HAVING duplicate_count > 1
