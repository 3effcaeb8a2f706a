-- Every field of every raw face as JSON text, with the legalities in key order.
-- uses: raw_faces
SELECT card_key, face_index, field_name, coalesce(nullif(value, 'null'), '') AS value
FROM (
    SELECT card_key, face_index, to_json(COLUMNS(* EXCLUDE (card_key, face_index)))::TEXT
    FROM (
        SELECT * REPLACE (list_sort(map_entries(legalities)) AS legalities)
        FROM (SELECT card_key, face_index, face.* FROM raw_faces)
    )
)
UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (card_key, face_index))))
