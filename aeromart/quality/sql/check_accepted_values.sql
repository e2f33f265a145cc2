-- Undocumented statuses in the fact.
-- uses: fact_listings
SELECT flight_status, count(*) AS occurrences
FROM fact_listings
WHERE flight_status NOT IN ('scheduled', 'active', 'landed', 'cancelled', 'incident', 'diverted')
GROUP BY ALL
