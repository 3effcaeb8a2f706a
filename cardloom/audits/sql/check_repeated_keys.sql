-- The keys that occur more than once in a staging table, such as colliding card ids.
-- uses: staging_keys
SELECT table_name, array_to_string(parts, '|') AS key_text, count(*) AS row_count
FROM staging_keys
GROUP BY table_name, parts
HAVING count(*) > 1
