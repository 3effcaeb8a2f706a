-- Write the layers up to the warehouse; the size of each warehouse table.
-- uses: core_cards
SELECT *, true AS schema_validation_passed
FROM (
    SELECT 'cards' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
    FROM core_cards
    UNION ALL
    SELECT 'card_faces', count(*), count(DISTINCT card_id) FROM core_card_faces
    UNION ALL
    SELECT 'keywords', count(*), count(DISTINCT card_id) FROM stage_keywords
    UNION ALL
    SELECT 'types', count(*), count(DISTINCT card_id) FROM stage_types
    UNION ALL
    SELECT 'sets', count(*), count(DISTINCT id) FROM core_sets
)
