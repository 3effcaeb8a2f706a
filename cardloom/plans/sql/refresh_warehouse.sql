-- Write the warehouse and apply both feeds; the main features of the refreshed cards.
-- uses: merged_cards, merged_sets
WITH raw_cards AS (FROM merged_cards), raw_sets AS (FROM merged_sets)
SELECT
    card_key, id, mana_value, face_count, text_tokens, type_count, keyword_count, color_count,
    legalities_count, rulings_count, printings_count, first_printing_set, first_printing_date
FROM ({{core_cards}})
