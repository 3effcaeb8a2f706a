-- Each set's root and depth in the hierarchy of sets, with broken links exposed.
WITH RECURSIVE
    links AS (SELECT DISTINCT code, parent_code FROM raw_sets),
    descent(code, root_code, depth, status) AS (
        SELECT code, code, 0::BIGINT, if(parent_code IS NULL, 'rooted', 'orphaned')
        FROM links
        WHERE parent_code IS NULL OR parent_code NOT IN (SELECT code FROM links)
        UNION ALL
        SELECT links.code, root_code, depth + 1, status
        FROM descent
        JOIN links ON parent_code = descent.code
    )
SELECT code, root_code, depth, coalesce(status, 'cyclic') AS status
FROM links
LEFT JOIN descent USING (code)
