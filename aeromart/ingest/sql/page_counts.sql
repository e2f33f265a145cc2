-- The declared and real record count of each page.
-- uses: inspected_pages
SELECT page_id, declared_count, actual_count, if(beyond < 0, 0, beyond) AS unfetched, verdict
FROM inspected_pages
