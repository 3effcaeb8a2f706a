-- The pairs of sets that largely print the same cards.
-- uses: set_pools
WITH sized AS (SELECT set_id, card_key, count(*) OVER (PARTITION BY set_id) AS cards FROM set_pools)
SELECT
    a.set_id AS set_a,
    b.set_id AS set_b,
    a.cards AS cards_a,
    b.cards AS cards_b,
    count(*) AS shared_cards,
    count(*) / (a.cards + b.cards - count(*)) AS overlap
FROM sized a
JOIN sized b ON a.card_key = b.card_key AND a.set_id < b.set_id
GROUP BY 1, 2, 3, 4
HAVING overlap >= 0.25
