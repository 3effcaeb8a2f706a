-- Each set's distinct cards.
-- uses: card_printings, card_design_features
SELECT DISTINCT set_id, release_date, card_key, is_first_printing, design_complexity_score
FROM card_printings
JOIN card_design_features USING (card_key)
