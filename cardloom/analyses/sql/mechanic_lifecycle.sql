-- When each mechanic appeared, peaked, rested and was last used.
-- uses: color_mechanics
WITH years AS (
    SELECT mechanic, first_printing_year AS yr, count(*) AS n
    FROM color_mechanics
    WHERE first_printing_year IS NOT NULL
    GROUP BY ALL
)
SELECT
    own.mechanic,
    sum(own.n)::BIGINT AS cards,
    min(own.yr) AS first_year,
    max(own.yr) AS last_year,
    count(*) AS active_years,
    first(own.yr ORDER BY own.n DESC, own.yr) AS peak_year,
    max(own.n) AS peak_cards,
    coalesce(max(own.yr - earlier.yr - 1), 0) AS longest_rest_years
FROM years own
ASOF LEFT JOIN years earlier ON own.mechanic = earlier.mechanic AND own.yr > earlier.yr
GROUP BY own.mechanic
