-- How many keywords permanent and other cards carry in each era.
-- uses: era_cards
SELECT
    CASE
        WHEN true IN (is_creature, is_artifact, is_enchantment, is_land, is_planeswalker)
            THEN 'Permanent'
        WHEN true IN (is_instant, is_sorcery) THEN 'Non-Permanent'
    END AS card_type_category,
    release_period,
    round(sum(keyword_count) / count(*) * 100) / 100 AS avg_number_of_keyword_mechanics_in_category,
    max(keyword_count) AS max_number_of_keyword_mechanics_in_category,
    (100 * count_if(keyword_count > 0) / count(*))::BIGINT AS percent_cards_with_keyword_mechanics
FROM era_cards
JOIN (SELECT card_key, keyword_count FROM core_cards) USING (card_key)
GROUP BY ALL
