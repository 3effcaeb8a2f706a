-- Save and return the intervals of each card's status in each format.
-- uses: card_records
WITH
    versions AS (
        SELECT
            card_key,
            published_at,
            faces[1].legalities AS legalities,
            row_number() OVER in_order AS number,
            lead(published_at) OVER in_order AS next_at
        FROM (
            FROM card_records
            WHERE status IN ('upsert', 'delete')
            QUALIFY feed_id = max(feed_id) OVER (PARTITION BY card_key, published_at)
        )
        WINDOW in_order AS (PARTITION BY card_key ORDER BY published_at)
    ),
    runs AS (
        SELECT *, number - row_number() OVER (PARTITION BY card_key, entry ORDER BY number) AS run
        FROM (SELECT *, unnest(map_entries(legalities)) AS entry FROM versions)
        WHERE entry.value IS NOT NULL
    )
SELECT
    card_key,
    entry.key AS format_name,
    entry.value AS status,
    min(published_at) AS valid_from,
    last(next_at ORDER BY number) AS valid_to
FROM runs
GROUP BY 1, 2, 3, run
