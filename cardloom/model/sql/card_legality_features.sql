-- Where each card may be played, and how many rulings and printings it has.
-- uses: stage_cards
SELECT
    card_key,
    coalesce(len(playable), 0) AS legalities_count,
    coalesce(len(rulings), 0) AS rulings_count,
    coalesce(len(printings), 0) AS printings_count,
    list_contains(playable, 'commander') IS TRUE AS is_legal_commander,
    list_contains(playable, 'legacy') IS TRUE AS is_legal_legacy,
    list_contains(playable, 'modern') IS TRUE AS is_legal_modern,
    list_contains(playable, 'pauper') IS TRUE AS is_legal_pauper
FROM (
    SELECT *, [e.key FOR e IN legalities IF e.value IN ('Legal', 'Restricted')] AS playable
    FROM stage_cards
)
