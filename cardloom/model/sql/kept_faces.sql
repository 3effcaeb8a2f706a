-- One row per face of a card in scope.
-- uses: raw_faces, scope_cards, card_slugs
SELECT card_key, id AS card_id, face_index, face
FROM raw_faces
JOIN scope_cards USING (card_key)
JOIN card_slugs USING (card_key)
WHERE verdict = 'kept'
