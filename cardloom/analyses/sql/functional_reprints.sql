-- The cards that repeat a design under another name.
-- uses: stage_faces, first_printings
SELECT
    card_key,
    first_value(card_key) OVER (design ORDER BY first_printing_date NULLS LAST, card_key)
        AS original_key,
    count(*) OVER design AS design_cards
FROM (FROM stage_faces QUALIFY count(*) OVER (PARTITION BY card_key) = 1)
JOIN first_printings USING (card_key)
WINDOW design AS (
    PARTITION BY mana_cost, type, power, toughness, loyalty, defense,
        if(name = '', text, replace(text, name, '~'))
)
QUALIFY design_cards > 1
