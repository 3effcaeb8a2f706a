-- Each dated set's new cards and reprints, and their complexity.
-- uses: set_pools
SELECT
    set_id,
    count(*) FILTER (is_first_printing) AS new_cards,
    count(*) - new_cards AS reprinted_cards,
    reprinted_cards / count(*) AS reprint_share,
    avg(design_complexity_score) FILTER (is_first_printing) AS avg_complexity_new,
    avg(design_complexity_score) FILTER (NOT is_first_printing) AS avg_complexity_reprinted
FROM set_pools
WHERE release_date IS NOT NULL
GROUP BY set_id
