-- A rounded design fingerprint of every expansion.
-- uses: set_design_profile
SELECT
    set_name,
    release_year,
    paper_constructed_cards_in_set,
    round(avg_mana_value * 100) / 100 AS avg_mana_value,
    avg_complexity_score::BIGINT AS avg_complexity_score,
    round(COLUMNS('^(creature|artifact|enchantment|instant|sorcery|land)_') * 100) / 100,
    (colorless_proportion * 100)::BIGINT AS percent_colorless_cards,
    (COLUMNS('^(mono|multi)_card_proportion$') * 100)::BIGINT AS "percent_\1colored_cards"
FROM set_design_profile
WHERE set_type = 'expansion'
