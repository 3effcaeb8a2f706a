-- The mechanics that share cards, and how far above chance.
-- uses: stage_keywords, stage_cards
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY keyword) AS cards FROM stage_keywords)
SELECT
    a.keyword AS mechanic_a,
    b.keyword AS mechanic_b,
    count(*) AS cards_with_both,
    a.cards AS cards_with_a,
    b.cards AS cards_with_b,
    count(*) * (SELECT count(*) FROM stage_cards) / (a.cards * b.cards) AS lift
FROM counted a
JOIN counted b ON a.card_key = b.card_key AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.cards, b.cards
