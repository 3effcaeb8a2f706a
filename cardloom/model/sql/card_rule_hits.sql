-- Which exclusion rules each card meets.
-- uses: raw_faces
SELECT
    card_key,
    source_file,
    bool_or(face.isFunny) IS TRUE AS funny,
    bool_or(lower(face.layout) IN (
        'augment', 'emblem', 'host', 'planar', 'reversible_card', 'scheme', 'token', 'vanguard'
    )) IS TRUE AS nonstandard_layout,
    bool_or(
        list_contains([lower(word) FOR word IN face.supertypes], 'host')
        OR list_has_any([lower(word) FOR word IN face.types], [
            'conspiracy', 'eaturecray', 'ever', 'phenome-nom', 'phenomenon', 'plane', 'scariest',
            'scheme', 'see', 'stickers', 'universewalker', 'you''ll'
        ])
        OR list_has_any(
            [lower(word) FOR word IN face.subtypes], ['attraction', 'contraption', 'dungeon']
        )
    ) IS TRUE AS nonstandard_type,
    bool_or(list_has_any(
        [lower(e.key) FOR e IN map_entries(face.legalities) IF e.value IN ('Legal', 'Restricted')],
        [
            'commander', 'legacy', 'modern', 'oathbreaker', 'oldschool', 'pauper', 'penny',
            'pioneer', 'premodern', 'standard', 'vintage'
        ]
    )) IS NOT TRUE AS not_paper_playable,
    bool_or(len(face.printings) = 1 AND face.printings[1] IN (
        'PUNH', 'PUNK', 'PUST', 'SUNF', 'UGL', 'ULST', 'UND', 'UNF', 'UNH', 'UNK', 'UST'
    )) IS TRUE AS from_unset
FROM raw_cards
LEFT JOIN raw_faces USING (card_key)
GROUP BY card_key, source_file
