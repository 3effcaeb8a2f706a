-- How common the 20 most used mechanics are among each color's monocolored cards.
-- uses: mono_mechanics
WITH percentages AS (
    SELECT mechanic, color, count(*) AS cards, round(100 * count(*) / pool * 10) / 10 AS percent
    FROM mono_mechanics
    JOIN (SELECT color, count(*) AS pool FROM era_cards GROUP BY color) USING (color)
    GROUP BY mechanic, color, pool
    UNION ALL
    SELECT DISTINCT mechanic, unnest((SELECT list(DISTINCT color) FROM era_cards)), 0, 0
    FROM mono_mechanics
)
SELECT
    mechanic,
    max(percent) FILTER (color = 'White') AS percent_mono_white_cards,
    max(percent) FILTER (color = 'Blue') AS percent_mono_blue_cards,
    max(percent) FILTER (color = 'Black') AS percent_mono_black_cards,
    max(percent) FILTER (color = 'Red') AS percent_mono_red_cards,
    max(percent) FILTER (color = 'Green') AS percent_mono_green_cards,
    sum(cards)::BIGINT AS mono_colored_cards_with_mechanic
FROM percentages
GROUP BY mechanic
ORDER BY sum(cards) DESC, mechanic
LIMIT 20
