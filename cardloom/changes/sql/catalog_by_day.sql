-- The size and mean complexity of the catalog in scope after each day of card changes.
-- uses: card_records
WITH
    versions AS MATERIALIZED (
        SELECT *, (row_number() OVER ())::TEXT AS version_key
        FROM (
            SELECT card_key, faces, published_on, published_at, feed_id
            FROM card_records
            WHERE status IN ('upsert', 'delete')
            UNION ALL
            SELECT card_key, faces, DATE '0001-01-01', NULL, NULL FROM raw_cards
        )
    ),
    lifetimes AS (
        SELECT
            version_key,
            published_on AS since,
            lead(published_on, 1, DATE '9999-12-31') OVER (
                PARTITION BY card_key ORDER BY published_at NULLS FIRST, feed_id
            ) AS replaced_on
        FROM versions
    ),
    scores AS (
        WITH raw_cards AS (SELECT version_key AS card_key, '' AS source_file, faces FROM versions)
        SELECT card_key AS version_key, design_complexity_score AS score
        FROM ({{card_design_features}})
    )
SELECT catalog_day, count(score) AS kept_cards, avg(score) AS avg_complexity_score
FROM (SELECT DISTINCT published_on AS catalog_day FROM versions WHERE feed_id IS NOT NULL)
JOIN lifetimes ON since <= catalog_day AND catalog_day < replaced_on
LEFT JOIN scores USING (version_key)
GROUP BY catalog_day
