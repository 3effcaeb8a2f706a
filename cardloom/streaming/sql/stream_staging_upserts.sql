-- Keep the staging tables current from the card feed; the faces that they end up with.
-- uses: latest_card_records
SELECT card_key, card_id, face_index, name, mana_value, type, text, feed_id
FROM (WITH raw_cards AS (FROM latest_card_records) FROM ({{stage_faces}}))
JOIN latest_card_records USING (card_key)
