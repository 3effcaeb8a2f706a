-- Save the raw sets and merge their changes in; one row per set of the result.
-- uses: merged_sets
WITH raw_sets AS (FROM merged_sets)
SELECT typed.* REPLACE (if(bad_size, NULL, total_cards) AS total_cards), origin, feed_id, verdict
FROM ({{typed_sets}}) AS typed
JOIN merged_sets ON code = id
JOIN ({{scope_sets}}) USING (code)
