-- The types, supertypes and subtypes of every kept face.
-- uses: kept_faces
SELECT DISTINCT card_key, card_id, face_index, type_kind, coalesce(word, '') AS type
FROM (
    SELECT * EXCLUDE (face), 'type' AS type_kind, unnest(face.types) AS word FROM kept_faces
    UNION ALL
    SELECT * EXCLUDE (face), 'supertype', unnest(face.supertypes) FROM kept_faces
    UNION ALL
    SELECT * EXCLUDE (face), 'subtype', unnest(face.subtypes) FROM kept_faces
)
