-- Each card's newest good record.
-- uses: card_records
SELECT card_key, '' AS source_file, faces, feed_id, status
FROM card_records
WHERE status IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY card_key ORDER BY published_at DESC, feed_id DESC) = 1
