-- Pair set announcements with the card versions within a week of them that list the set.
-- uses: card_records
SELECT DISTINCT
    announced.feed_id AS set_feed_id,
    card.feed_id AS card_feed_id,
    code,
    card_key,
    card.published_at < announced.published_at AS card_first
FROM set_feed AS announced
JOIN (SELECT *, unnest(faces[1].printings) AS code FROM card_records) AS card USING (code)
WHERE abs(epoch_us(card.published_at) - epoch_us(announced.published_at)) <= 168 * 3600e6
