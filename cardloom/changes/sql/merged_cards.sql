-- The raw cards after all changes.
-- uses: latest_card_records
SELECT card_key, source_file, faces, 'untouched' AS origin, NULL AS feed_id
FROM raw_cards
ANTI JOIN latest_card_records USING (card_key)
UNION ALL
SELECT
    card_key,
    source_file,
    faces,
    if(card_key IN (SELECT r.card_key FROM raw_cards r), 'updated', 'inserted'),
    feed_id
FROM latest_card_records
WHERE status = 'upsert'
