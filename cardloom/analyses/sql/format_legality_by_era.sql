-- How much of each era's card pool is playable or banned in each format.
-- uses: era_cards
SELECT
    lower(entry.key) AS format_name,
    release_period,
    count(DISTINCT card_key) FILTER (entry.value IN ('Legal', 'Restricted')) AS playable_cards,
    count(DISTINCT card_key) FILTER (entry.value = 'Banned') AS banned_cards,
    playable_cards / max(era_size) AS playable_share
FROM (SELECT card_key, unnest(legalities) AS entry FROM stage_cards)
JOIN (SELECT *, count(*) OVER (PARTITION BY release_period) AS era_size FROM era_cards)
    USING (card_key)
GROUP BY 1, 2
