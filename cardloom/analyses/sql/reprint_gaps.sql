-- How long each reprinted card waited between releases.
-- uses: card_printings
SELECT
    card_key,
    count(*) + 1 AS release_days,
    arg_min(gap, release_date) AS first_gap_days,
    max(gap) AS longest_gap_days,
    first(release_date ORDER BY gap DESC, release_date) AS longest_gap_start
FROM (
    SELECT
        *,
        lead(release_date) OVER (PARTITION BY card_key ORDER BY release_date) - release_date AS gap
    FROM (SELECT DISTINCT card_key, release_date FROM card_printings)
)
WHERE gap IS NOT NULL
GROUP BY card_key
