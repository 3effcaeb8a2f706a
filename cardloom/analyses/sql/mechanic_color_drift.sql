-- Whether each common mechanic stays with one color from era to era.
-- uses: mono_mechanics
SELECT
    *,
    lag(dominant_color) OVER (PARTITION BY mechanic ORDER BY release_period) AS previous_color,
    (previous_color <> dominant_color) IS TRUE AS color_changed
FROM (
    SELECT
        mechanic,
        release_period,
        (sum(count(*)) OVER (PARTITION BY mechanic, release_period))::BIGINT AS cards,
        color AS dominant_color,
        count(*) / cards AS dominant_share
    FROM mono_mechanics
    WHERE mechanic IN (SELECT mechanic FROM mono_mechanics GROUP BY ALL HAVING count(*) >= 50)
    GROUP BY mechanic, release_period, color
    QUALIFY 1 = row_number() OVER (
        PARTITION BY mechanic, release_period ORDER BY count(*) DESC, color
    )
)
