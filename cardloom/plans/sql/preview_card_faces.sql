-- Write the CSV preview of the warehouse faces; its numbered rows as read back.
-- uses: core_card_faces
SELECT
    row_number() OVER (ORDER BY card_id, face_index, card_key) AS row_position,
    card_id,
    face_index,
    name,
    coalesce(to_json(colors)::TEXT, '') AS colors,
    coalesce(mana_cost, '') AS mana_cost,
    text
FROM core_card_faces
QUALIFY row_position <= 100
