-- The card view: year, color structure, type flags and complexity score.
-- uses: core_cards
SELECT
    card_key,
    id AS card_id,
    name AS card_name,
    first_printing_date,
    year(first_printing_date) AS first_printing_year,
    mana_value, color_identity, color_count, is_colorless, is_mono, is_multi,
    COLUMNS('^is_(white|blue|black|red|green)$'),
    face_count, text_length, text_tokens, rulings_count, printings_count,
    text_tokens + 10 * rulings_count AS design_complexity_score,
    list_contains(words, 'creature') IS TRUE AS is_creature,
    list_contains(words, 'artifact') IS TRUE AS is_artifact,
    list_contains(words, 'enchantment') IS TRUE AS is_enchantment,
    list_contains(words, 'instant') IS TRUE AS is_instant,
    list_contains(words, 'sorcery') IS TRUE AS is_sorcery,
    list_contains(words, 'land') IS TRUE AS is_land,
    list_contains(words, 'planeswalker') IS TRUE AS is_planeswalker
FROM core_cards
LEFT JOIN (
    SELECT card_key, list(lower(type)) AS words
    FROM stage_types
    WHERE type_kind = 'type'
    GROUP BY card_key
) USING (card_key)
