-- For each creature, the later ones of its colors that beat its printed stats.
-- uses: creature_design_features
WITH faces AS (
    SELECT *, concat(is_white, is_blue, is_black, is_red, is_green) AS colors
    FROM creature_design_features
    WHERE first_printing_year IS NOT NULL AND NOT has_variable_mana_cost
)
SELECT
    own.card_key,
    own.face_index,
    count(better.card_key) AS outclassed_by,
    min(better.first_printing_year) AS first_outclassed_year
FROM faces own
LEFT JOIN faces better
    ON better.colors = own.colors
    AND better.first_printing_year > own.first_printing_year
    AND better.mana_value <= own.mana_value
    AND better.power >= own.power
    AND better.toughness >= own.toughness
    AND (better.mana_value < own.mana_value OR better.power > own.power
        OR better.toughness > own.toughness)
GROUP BY ALL
