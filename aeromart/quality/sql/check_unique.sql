-- Primary keys that occur more than once.
-- uses: primary_keys
SELECT *, count(*) AS occurrences
FROM primary_keys WHERE key_value IS NOT NULL GROUP BY ALL HAVING occurrences > 1
