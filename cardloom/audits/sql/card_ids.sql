-- Every card's id and the number of cards that share it.
-- uses: card_slugs
SELECT card_key, id, count(*) OVER (PARTITION BY id) AS cards_with_id FROM card_slugs
