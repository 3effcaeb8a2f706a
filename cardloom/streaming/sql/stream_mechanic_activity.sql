-- Count the published versions and cards per week and mechanic.
-- uses: parse_card_feed
SELECT
    date_trunc('week', published_on)::DATE AS week_start,
    coalesce(keyword, '') AS mechanic,
    count(DISTINCT feed_id) AS versions,
    count(DISTINCT card_key) AS cards
FROM (SELECT *, unnest(faces[1].keywords) AS keyword FROM card_records)
WHERE feed_id IN (SELECT p.feed_id FROM parse_card_feed p WHERE verdict = 'kept')
GROUP BY ALL
