-- Every raw set record in the staging types, kept or not.
SELECT
    code AS id,
    parent_code AS parent_set,
    coalesce(name, '') AS name,
    CASE WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d') AND release_date >= '0001'
        THEN try_cast(release_date AS DATE)
    END AS release_date,
    coalesce(block, '') AS block,
    set_type AS type,
    coalesce(total_set_size, 0) AS total_cards
FROM raw_sets
