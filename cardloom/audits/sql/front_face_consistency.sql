-- The card-level fields on which the faces of a card disagree.
-- uses: face_field_values
SELECT card_key, field_name, count(*) AS differing_faces, min(later.face_index) AS first_face_index
FROM face_field_values front
JOIN face_field_values later USING (card_key, field_name)
WHERE front.face_index = 0 AND later.value <> front.value AND field_name IN (
    'name', 'layout', 'manaValue', 'edhrecRank', 'hasAlternativeDeckLimit', 'isGameChanger',
    'isReserved', 'colorIdentity', 'printings', 'keywords', 'legalities', 'rulings'
)
GROUP BY ALL
