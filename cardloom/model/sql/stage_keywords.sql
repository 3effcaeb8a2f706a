-- The distinct keywords of each kept card.
-- uses: kept_faces
SELECT DISTINCT card_key, card_id, coalesce(word, '') AS keyword
FROM (SELECT card_key, card_id, unnest(face.keywords) AS word FROM kept_faces WHERE face_index = 0)
