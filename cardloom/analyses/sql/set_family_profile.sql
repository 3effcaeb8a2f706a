-- The sets, cards and span of releases of each product family.
-- uses: set_pools, set_family_roots
WITH members AS (
    SELECT
        *,
        coalesce(root_code, code) AS family_code,
        row_number() OVER (PARTITION BY family_code, card_key) AS repetition
    FROM set_pools
    JOIN set_family_roots ON code = set_id
)
SELECT
    family_code,
    count(DISTINCT set_id) AS set_count,
    count(DISTINCT card_key) AS cards,
    avg(design_complexity_score) FILTER (repetition = 1) AS avg_complexity_score,
    min(release_date) AS first_release,
    max(release_date) AS last_release
FROM members
GROUP BY family_code
