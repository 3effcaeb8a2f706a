-- Each keyword of a monocolored card with the card's color and era.
-- uses: era_cards
SELECT card_key, keyword AS mechanic, color, release_period
FROM stage_keywords
JOIN era_cards USING (card_key)
WHERE is_mono
