-- Text size, rulings, complexity, and multicolored and multi-face designs per era.
-- uses: era_cards
SELECT
    release_period,
    (sum(text_tokens) / count(*))::BIGINT AS avg_text_tokens_per_card,
    round(sum(rulings_count) / count(*) * 100) / 100 AS avg_rulings_count_per_card,
    (sum(design_complexity_score) / count(*))::BIGINT AS avg_design_complexity_score,
    (count_if(is_multi) / count(*) * 100)::BIGINT AS percent_multicolored_cards,
    (100 * count_if(face_count > 1) / count(*))::BIGINT AS percent_multiface_cards
FROM era_cards
GROUP BY ALL
