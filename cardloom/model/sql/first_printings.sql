-- The earliest dated, kept set in which each card was printed.
-- uses: listed_codes, core_sets
SELECT card_key, first_printing_set, first_printing_date
FROM stage_cards
LEFT JOIN (
    SELECT card_key, id AS first_printing_set, release_date AS first_printing_date
    FROM listed_codes
    JOIN core_sets ON id = code AND release_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_key ORDER BY release_date, printing_index) = 1
) USING (card_key)
