-- Fact rows outside the calendar.
-- uses: fact_listings
SELECT raw_id, flight_key, date_key, batch_id
FROM fact_listings WHERE date_key NOT BETWEEN 20240101 AND 20261231
