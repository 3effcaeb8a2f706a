-- Save the raw cards and merge their changes in; one row per card of the result.
-- uses: merged_cards
SELECT
    card_key, origin, feed_id, coalesce(len(faces), 0) AS face_count, faces[1].text AS text, verdict
FROM merged_cards
JOIN (WITH raw_cards AS (FROM merged_cards) FROM ({{scope_cards}})) USING (card_key)
