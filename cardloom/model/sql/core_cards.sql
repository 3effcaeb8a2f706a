-- The warehouse cards: staged cards with all derived features.
-- uses: card_face_rollup, card_legality_features, first_printings
SELECT *
FROM stage_cards
JOIN card_face_rollup USING (card_key)
JOIN card_legality_features USING (card_key)
JOIN first_printings USING (card_key)
