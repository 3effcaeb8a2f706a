-- Each common mechanic's five colors, ranked by share.
-- uses: mono_mechanics
SELECT
    mechanic,
    color,
    count(card_key) AS cards,
    count(card_key) / total AS share,
    row_number() OVER (PARTITION BY mechanic ORDER BY count(card_key) DESC, color) AS color_rank
FROM (
    SELECT mechanic, count(*) AS total, unnest(['White', 'Blue', 'Black', 'Red', 'Green']) AS color
    FROM mono_mechanics
    GROUP BY mechanic
    HAVING count(*) >= 50
)
LEFT JOIN mono_mechanics USING (mechanic, color)
GROUP BY mechanic, color, total
