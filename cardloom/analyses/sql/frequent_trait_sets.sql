-- The recurring combinations of colors, types and keywords.
-- uses: core_card_faces, stage_types, stage_keywords, stage_cards
WITH RECURSIVE
    card_traits(card_key, tag) AS (
        SELECT card_key, 'color:' || unnest(list_intersect(colors, ['W', 'U', 'B', 'R', 'G']))
        FROM core_card_faces
        UNION
        SELECT card_key, 'type:' || lower(type) FROM stage_types WHERE type_kind = 'type'
        UNION
        SELECT card_key, 'keyword:' || keyword FROM stage_keywords
    ),
    subsets(card_key, traits) AS (
        SELECT card_key, [tag] FROM card_traits
        UNION ALL
        SELECT card_key, list_append(traits, tag)
        FROM subsets
        JOIN card_traits USING (card_key)
        WHERE tag > traits[-1]
    )
SELECT traits, count(*) AS cards, count(*) / (SELECT count(*) FROM stage_cards) AS support
FROM subsets
WHERE len(traits) > 1
GROUP BY traits
HAVING count(*) >= 5 AND 1000 * count(*) >= (SELECT count(*) FROM stage_cards)
