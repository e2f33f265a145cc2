-- Each calendar day with its number of fact rows.
-- uses: calendar_days, fact_listings
SELECT calendar_days.*, count(raw_id) AS flights
FROM calendar_days LEFT JOIN fact_listings USING (date_key)
GROUP BY ALL
