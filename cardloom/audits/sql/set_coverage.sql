-- How much of each kept set's published size its kept cards cover.
-- uses: core_sets, scope_cards
SELECT
    id AS set_id,
    total_cards AS published_cards,
    count(DISTINCT card_key) AS listed_cards,
    count(DISTINCT card_key) FILTER (verdict = 'kept') AS kept_cards,
    kept_cards / nullif(total_cards, 0) AS coverage
FROM core_sets
LEFT JOIN (SELECT card_key, unnest(faces[1].printings) AS id FROM raw_cards) USING (id)
LEFT JOIN scope_cards USING (card_key)
GROUP BY id, total_cards
