-- One row per element of a kept card's printings.
-- uses: stage_cards
SELECT card_key, unnest(range(len(printings))) AS printing_index, unnest(printings) AS code
FROM stage_cards
