-- The flights of each operator that each partner sells.
-- uses: operated_listings, physical_flights
WITH totals AS (SELECT operating_carrier, count(*) AS total FROM physical_flights GROUP BY 1)
SELECT operating_carrier, marketing_carrier, count(DISTINCT flight) AS flights,
    count(DISTINCT [origin, destination]) AS routes, flights / any_value(total) AS covered_share
FROM operated_listings JOIN totals USING (operating_carrier)
WHERE has_codeshare AND marketing_carrier IS NOT NULL
GROUP BY 1, 2
