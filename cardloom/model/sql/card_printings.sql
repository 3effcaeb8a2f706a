-- Each listing of a kept set by a kept card, with the set's details.
-- uses: first_printings
SELECT
    card_key,
    printing_index,
    id AS set_id,
    name AS set_name,
    type AS set_type,
    release_date,
    id IS NOT DISTINCT FROM first_printing_set AS is_first_printing
FROM listed_codes
JOIN core_sets ON id = code
JOIN first_printings USING (card_key)
