-- Per source file, the cards that each scope rule catches.
-- uses: card_rule_hits
SELECT
    source_file,
    count(*) AS cards,
    count_if(COLUMNS(* EXCLUDE (card_key, source_file, hits)))::BIGINT,
    count(*) FILTER (hits > 1) AS several_rules,
    count(*) FILTER (hits = 0) AS kept
FROM (
    SELECT
        *,
        funny::INT + nonstandard_layout::INT + nonstandard_type::INT + not_paper_playable::INT
            + from_unset::INT AS hits
    FROM card_rule_hits
)
GROUP BY source_file
