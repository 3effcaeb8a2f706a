-- The set view: cost, complexity, types and colors of the cards printed in each set.
-- uses: card_printings, card_design_features
SELECT
    set_id,
    set_name,
    release_date,
    year(release_date) AS release_year,
    set_type,
    total_cards AS all_cards_in_set,
    count(*) AS paper_constructed_cards_in_set,
    avg(COLUMNS('^(mana_value|color_count|text_tokens|rulings_count)$')::DOUBLE) AS "avg_\1",
    avg(design_complexity_score::DOUBLE) AS avg_complexity_score,
    avg(COLUMNS('^is_(creature|artifact|enchantment|instant|sorcery|planeswalker)$')::DOUBLE)
        AS "\1_type_share",
    avg(is_land::DOUBLE) AS land_type_share,
    avg(COLUMNS('^is_(white|blue|black|red|green)$')::DOUBLE) AS "\1_color_share",
    avg(is_colorless::DOUBLE) AS colorless_proportion,
    avg(COLUMNS('^is_(mono|multi)$')::DOUBLE) AS "\1_card_proportion"
FROM card_printings
JOIN card_design_features USING (card_key)
JOIN (SELECT id AS set_id, total_cards FROM core_sets) USING (set_id)
GROUP BY ALL
