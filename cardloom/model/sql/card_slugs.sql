-- The id of every raw card.
SELECT card_key, trim(regexp_replace(without_commas, '[^a-z0-9]+', '-', 'g'), '-') AS id
FROM (
    SELECT
        card_key,
        regexp_replace(lower(card_key), '[\x{0300}-\x{036F}]', '', 'g') AS unmarked,
        replace(replace(replace(replace(
            strip_accents(unmarked), 'æ', 'ae'), 'œ', 'oe'), 'ø', 'o'), 'ß', 'ss') AS plain,
        -- Twice, because matches cannot share a digit.
        regexp_replace(
            regexp_replace(plain, '(\d),(\d)', '\1\2', 'g'), '(\d),(\d)', '\1\2', 'g'
        ) AS without_commas
    FROM raw_cards
)
