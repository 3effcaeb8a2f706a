-- Each card's counts, text size and color structure over all of its faces.
-- uses: core_card_faces, stage_types, stage_keywords
SELECT
    *,
    is_white::BIGINT + is_blue::INT + is_black::INT + is_red::INT + is_green::INT AS color_count,
    color_count = 0 AS is_colorless,
    color_count = 1 AS is_mono,
    color_count > 1 AS is_multi
FROM (
    SELECT
        card_key,
        count(*) AS face_count,
        sum(length(text))::BIGINT AS text_length,
        sum(len(regexp_extract_all(text, '[^\pZ\t-\r\x{85}\x1c-\x1f]+')))::BIGINT AS text_tokens,
        (SELECT nullif(count(DISTINCT t.type), 0) FROM stage_types t WHERE t.card_key = f.card_key)
            AS type_count,
        (SELECT count(*) FROM stage_keywords k WHERE k.card_key = f.card_key) AS keyword_count,
        card_key IN (SELECT t.card_key FROM stage_types t WHERE lower(t.type) = 'legendary')
            AS is_legendary,
        bool_or(COLUMNS('^is_(white|blue|black|red|green)$'))
    FROM core_card_faces f
    GROUP BY card_key
)
