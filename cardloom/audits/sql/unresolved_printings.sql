-- The set codes that cannot date a card.
-- uses: first_printings
SELECT
    code AS set_code,
    CASE
        WHEN code NOT IN (SELECT s.code FROM raw_sets s) THEN 'unknown_set'
        WHEN code NOT IN (SELECT id FROM core_sets) THEN 'out_of_scope'
        ELSE 'undated'
    END AS reason,
    count(DISTINCT card_key) AS cards,
    count(DISTINCT card_key) FILTER (first_printing_date IS NULL) AS undated_cards
FROM listed_codes
JOIN first_printings USING (card_key)
ANTI JOIN core_sets ON id = code AND release_date IS NOT NULL
WHERE code IS NOT NULL
GROUP BY code
