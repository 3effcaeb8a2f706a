-- Each card change once, with its status; the bad ones are also saved to a quarantine.
-- uses: card_records
SELECT feed_id, card_key, status, len(faces) AS face_count, verdict
FROM card_records
LEFT JOIN (
    WITH raw_cards AS (
        SELECT feed_id AS card_key, '' AS source_file, faces
        FROM card_records
        WHERE status = 'upsert'
    )
    SELECT card_key AS feed_id, verdict FROM ({{scope_cards}})
) USING (feed_id)
