-- Each set change once in the staging types, with flags for values that did not convert.
SELECT
    feed_id,
    coalesce(code, '') AS id,
    parent_code AS parent_set,
    coalesce(name, '') AS name,
    parsed_date AS release_date,
    coalesce(block, '') AS block,
    set_type AS type,
    if(parsed_size = floor(parsed_size), try_cast(parsed_size AS BIGINT), NULL) AS total_cards,
    typed.release_date IS NOT NULL AND parsed_date IS NULL AS bad_date,
    total_cards IS NULL AS bad_size
FROM (
    SELECT DISTINCT
        *,
        CASE WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date >= '0001'
            THEN try_cast(release_date AS DATE)
        END AS parsed_date,
        CASE
            WHEN total_set_size IS NULL THEN 0
            WHEN regexp_full_match(total_set_size, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(total_set_size AS DECIMAL(38, 18))
        END AS parsed_size
    FROM set_feed
) AS typed
