-- Every face of a kept card as a typed row.
-- uses: kept_faces
SELECT
    card_key,
    card_id,
    face_index,
    coalesce(nullif(face.faceName, ''), face.name, '') AS name,
    face.side,
    face.colors,
    face.defense,
    CASE WHEN cost = floor(cost) THEN try_cast(cost AS BIGINT) END AS mana_value,
    face.loyalty,
    face.manaCost AS mana_cost,
    face.power,
    coalesce(face.text, '') AS text,
    face.toughness,
    coalesce(face.type, '') AS type
FROM (SELECT *, coalesce(nullif(face.faceManaValue, 0), face.manaValue, 0) AS cost FROM kept_faces)
