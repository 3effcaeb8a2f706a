-- The groups of sets that largely shared card pools link, directly or not.
-- uses: set_overlap
WITH RECURSIVE reachable(set_id, other) AS (
    SELECT DISTINCT set_id, set_id FROM set_pools
    UNION
    SELECT set_id, b
    FROM reachable
    JOIN (
        SELECT set_a AS a, set_b AS b FROM set_overlap
        UNION ALL
        SELECT set_b, set_a FROM set_overlap
    ) ON a = other
)
SELECT set_id, min(other) AS lineage_id, count(*) AS lineage_sets FROM reachable GROUP BY set_id
