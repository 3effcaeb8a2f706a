-- Every card with its first reason for exclusion, or kept.
-- uses: card_rule_hits
SELECT
    card_key,
    CASE
        WHEN funny THEN 'funny'
        WHEN nonstandard_layout THEN 'nonstandard_layout'
        WHEN nonstandard_type THEN 'nonstandard_type'
        WHEN not_paper_playable THEN 'not_paper_playable'
        WHEN from_unset THEN 'from_unset'
        ELSE 'kept'
    END AS verdict
FROM card_rule_hits
