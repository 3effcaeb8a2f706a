-- One row per face of any raw card.
SELECT card_key, unnest(range(len(faces))) AS face_index, unnest(faces) AS face
FROM raw_cards
