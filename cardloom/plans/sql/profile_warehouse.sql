-- The gaps, variety and measures of every column of the warehouse, whose tables must have rows.
-- uses: core_cards
WITH records AS (
    SELECT 'cards' AS table_name, to_json(core_cards) AS record FROM core_cards
    UNION ALL
    SELECT 'card_faces', to_json(core_card_faces) FROM core_card_faces
    UNION ALL
    SELECT 'keywords', to_json(stage_keywords) FROM stage_keywords
    UNION ALL
    SELECT 'types', to_json(stage_types) FROM stage_types
    UNION ALL
    SELECT 'sets', to_json(core_sets) FROM core_sets
),
cells AS (
    SELECT table_name, unnest(map_entries(record::MAP(VARCHAR, JSON)), recursive := true)
    FROM records
),
measured AS (
    SELECT
        table_name,
        key AS column_name,
        key IN ('colors', 'color_identity', 'printings', 'legalities', 'rulings') AS is_nested,
        CASE
            WHEN json_type(value) = 'ARRAY' THEN json_array_length(value)
            WHEN key LIKE '%_date' THEN year((value ->> '$')::DATE)
            WHEN json_type(value) = 'VARCHAR' THEN length(value ->> '$')
            ELSE value::DOUBLE + 0
        END AS measure,
        if(json_type(value) = 'DOUBLE' OR measure IS NULL, measure::VARCHAR, value::VARCHAR) AS own,
        count(own) OVER (PARTITION BY table_name, key, own) AS rows_alike
    FROM cells
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(measure) AS null_values,
    count(*) FILTER (measure = 0) AS blank_values,
    if(is_nested, NULL, count(DISTINCT own)) AS distinct_values,
    if(is_nested, NULL, max(rows_alike)) AS top_value_rows,
    min(measure) AS min_measure,
    median(measure) AS median_measure,
    max(measure) AS max_measure
FROM measured
GROUP BY table_name, column_name, is_nested
