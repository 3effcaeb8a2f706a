-- Write the filtered and the staging layer; the size and findings of each staging table.
-- uses: check_missing_keys, check_repeated_keys
SELECT *, missing_keys + repeated_keys = 0 AS validation_passed
FROM (
    SELECT
        table_name,
        max(row_count) AS row_count,
        sum(null_rows + empty_rows)::BIGINT AS missing_keys,
        (SELECT count(*) FROM check_repeated_keys r WHERE r.table_name = m.table_name)
            AS repeated_keys,
        CASE table_name
            WHEN 'cards' THEN (SELECT count(*) - count(mana_value) FROM stage_cards)
            WHEN 'faces' THEN (SELECT count(*) - count(mana_value) FROM stage_faces)
            WHEN 'sets' THEN (
                SELECT count(*) - count(release_date)
                FROM stage_sets
                WHERE id IN (SELECT code FROM raw_sets r WHERE r.release_date IS NOT NULL)
            )
            ELSE 0
        END AS failed_values
    FROM check_missing_keys m
    GROUP BY table_name
)
