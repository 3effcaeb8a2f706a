-- The card view with each card's era and, if it has just one, its color.
-- uses: card_design_features, year_eras
SELECT
    card_design_features.*,
    release_period,
    CASE WHEN is_mono THEN ['White', 'Blue', 'Black', 'Red', 'Green'][
        list_position([is_white, is_blue, is_black, is_red, is_green], true)
    ] END AS color
FROM card_design_features
JOIN year_eras ON era_year IS NOT DISTINCT FROM first_printing_year
