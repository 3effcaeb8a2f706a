-- The null and empty values in each key column of the staging tables.
-- uses: staging_keys
SELECT
    table_name,
    column_name,
    count(parts) AS row_count,
    count(parts) - count(parts[place]) AS null_rows,
    count(*) FILTER (parts[place] = '') AS empty_rows,
    null_rows + empty_rows = 0 AS passed
FROM (
    VALUES
        ('cards', 'id', 1), ('sets', 'id', 1), ('faces', 'card_id', 1), ('keywords', 'card_id', 1),
        ('types', 'card_id', 1), ('faces', 'face_index', 2), ('types', 'face_index', 2)
) AS checked(table_name, column_name, place)
LEFT JOIN staging_keys USING (table_name)
GROUP BY table_name, column_name
