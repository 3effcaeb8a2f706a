-- The mechanics view: every keyword of a card with the card's year and colors.
-- uses: card_design_features
SELECT
    card_key,
    card_id,
    keyword AS mechanic,
    first_printing_year,
    color_count,
    COLUMNS('^is_(white|blue|black|red|green)$'),
    ['Colorless', 'Monocolored', 'Multicolored'][least(color_count, 2) + 1] AS color_category
FROM stage_keywords
JOIN card_design_features USING (card_key, card_id)
