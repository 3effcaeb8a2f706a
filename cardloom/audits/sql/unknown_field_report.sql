-- The undeclared fields that arrive in card changes.
-- uses: card_records
SELECT
    field_name,
    count(DISTINCT feed_id) AS records,
    count(DISTINCT card_key) AS cards,
    min(published_at) AS first_seen,
    max(published_at) AS last_seen
FROM (
    SELECT
        *,
        unnest(flatten([json_keys(f) FOR f IN json_extract(faces_json, '$[*]')])) AS field_name
    FROM card_records
    WHERE status = 'upsert'
)
WHERE field_name NOT IN (
    'name', 'faceName', 'side', 'layout', 'manaCost', 'type', 'text', 'power', 'toughness',
    'loyalty', 'defense', 'manaValue', 'faceManaValue', 'edhrecRank', 'hasAlternativeDeckLimit',
    'isGameChanger', 'isReserved', 'isFunny', 'colors', 'colorIdentity', 'keywords', 'types',
    'supertypes', 'subtypes', 'printings', 'legalities', 'rulings'
)
GROUP BY field_name
