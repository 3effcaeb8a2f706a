-- Keep the set profiles current from the card feed; the profiles that result.
-- uses: merged_cards
WITH raw_cards AS (FROM merged_cards)
SELECT
    set_id, paper_constructed_cards_in_set, avg_mana_value, avg_complexity_score,
    creature_type_share, multi_card_proportion
FROM ({{set_design_profile}})
