-- The raw sets after all changes; bad_size tells a size that did not convert from a missing one.
-- uses: conform_set_feed
SELECT DISTINCT *, 'untouched' AS origin, NULL::BIGINT AS feed_id, false AS bad_size
FROM raw_sets
ANTI JOIN set_feed USING (code)
UNION ALL BY NAME
SELECT
    set_feed.* EXCLUDE (published_at, received_at) REPLACE (total_cards AS total_set_size),
    if(code IN (SELECT r.code FROM raw_sets r), 'updated', 'inserted') AS origin,
    bad_size
FROM set_feed
JOIN conform_set_feed USING (feed_id)
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code ORDER BY published_at DESC, feed_id DESC) = 1
