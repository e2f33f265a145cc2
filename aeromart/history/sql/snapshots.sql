-- The listings that have a flight code.
-- uses: operated_listings
SELECT * FROM operated_listings WHERE flight_identifier <> ''
