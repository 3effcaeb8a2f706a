-- How the mana values of each era's cards are distributed.
-- uses: era_cards
SELECT DISTINCT
    release_period,
    mana_value,
    count(*) OVER (PARTITION BY release_period, mana_value) AS cards,
    cards / count(*) OVER (PARTITION BY release_period) AS card_share,
    cume_dist() OVER (PARTITION BY release_period ORDER BY mana_value) AS cumulative_share
FROM era_cards
WHERE NOT is_land AND mana_value IS NOT NULL
