-- How alike each two colors are in their mechanics, per era.
-- uses: mono_mechanics
WITH
    profiles AS (
        SELECT release_period, color, mechanic, count(*) AS n FROM mono_mechanics GROUP BY ALL
    ),
    lengths AS (SELECT release_period, color, sqrt(sum(n * n)) AS norm FROM profiles GROUP BY ALL)
SELECT
    a.release_period,
    a.color AS color_a,
    b.color AS color_b,
    count(y.n) AS shared_mechanics,
    coalesce(sum(x.n * y.n), 0) / max(a.norm * b.norm) AS similarity
FROM lengths a
JOIN lengths b ON a.release_period = b.release_period AND a.color < b.color
JOIN profiles x ON x.release_period = a.release_period AND x.color = a.color
LEFT JOIN profiles y
    ON y.release_period = b.release_period AND y.color = b.color AND y.mechanic = x.mechanic
GROUP BY ALL
