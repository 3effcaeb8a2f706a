-- Sentence length and new vocabulary of rules text per year.
-- uses: stage_faces, card_design_features
WITH faces AS (
    SELECT
        first_printing_year,
        card_key,
        if(name = '', text, replace(text, name, '~')) AS masked,
        regexp_extract_all(masked, '\p{L}+') AS words,
        [part FOR part IN regexp_split_to_array(masked, '[.!?\n]')
            IF regexp_matches(part, '\p{L}')] AS sentences
    FROM stage_faces
    JOIN (SELECT card_key, first_printing_year FROM card_design_features) USING (card_key)
    WHERE first_printing_year IS NOT NULL
),
uses AS (
    SELECT *, first_printing_year = min(first_printing_year) OVER (PARTITION BY word) AS is_new
    FROM (SELECT first_printing_year, card_key, lower(unnest(words)) AS word FROM faces)
)
SELECT
    totals.*,
    count(DISTINCT word) AS vocabulary,
    count(DISTINCT word) FILTER (is_new) AS new_words,
    count(DISTINCT card_key) FILTER (is_new) AS cards_with_new_words
FROM (
    SELECT
        first_printing_year,
        count(DISTINCT card_key) AS cards,
        sum(len(faces.words))::BIGINT AS words,
        sum(len(faces.sentences))::BIGINT AS sentences,
        sum(len(faces.words)) / nullif(sum(len(faces.sentences)), 0) AS words_per_sentence
    FROM faces
    GROUP BY first_printing_year
) AS totals
LEFT JOIN uses USING (first_printing_year)
GROUP BY ALL
