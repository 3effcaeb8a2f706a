-- Kept cards, flattened to one typed row each.
-- uses: kept_faces
SELECT
    card_key,
    card_id AS id,
    coalesce(face.name, '') AS name,
    face.layout,
    CASE
        WHEN face.manaValue IS NULL THEN 0
        WHEN face.manaValue = floor(face.manaValue) THEN try_cast(face.manaValue AS BIGINT)
    END AS mana_value,
    face.edhrecRank AS edh_rec_rank,
    face.hasAlternativeDeckLimit IS TRUE AS has_alt_deck_limit,
    face.isGameChanger IS TRUE AS is_game_changer,
    face.isReserved IS TRUE AS is_reserved,
    face.colorIdentity AS color_identity,
    face.printings,
    list_sort(map_entries(face.legalities)) AS legalities,
    face.rulings
FROM kept_faces
WHERE face_index = 0
